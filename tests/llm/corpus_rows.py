"""A small corpus with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdklmnprst" for b in ("a", "e", "io", "ou") for c in ("n", "r", "st", "", "é", "lm", "nd", "x", "sh", "ck")]
    lines, line = [], []
    for _ in range(n):
        line.append(draw.choice(words[:vocabulary]))
        if draw.random() < 0.08:
            lines.append(" ".join(line).capitalize() + ".")
            line = []
    return "\n".join(lines + [" ".join(line)])


def corpus():
    passage = prose(99, 60)
    texts = [prose(i, 40 + 9 * i) for i in range(40)]
    texts += [texts[3], texts[3], texts[7].replace("ban", "dan", 1), texts[9] + " one"]
    texts += [f"{texts[11]}\n{passage}\n{texts[12]}", f"{passage} {texts[13]}", f"{texts[14]}\t{passage}"]
    texts += [None, None, "", " \n\t", "a", "two words", "word " * 5000, prose(77, 20000), "x" * 60000, "é🙂 ß İ Σας"]
    texts += ["WORDS!! IN!! CAPITALS!! " * 30, "a | b | c\n" * 40, "no\x00nul \x1f unit\x85sep\xa0nbsp \r\n end"]
    return [(i, t, "en", None if i % 11 == 5 else f"s{i % 3 * (i % 2)}", len(t or "")) for i, t in enumerate(texts)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}

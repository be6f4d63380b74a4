"""Small made-up corpora with the rows that real ones have, odd ones included."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that operators also use for their results, or on the way there.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, target string, copies string, "
          "n_words string, score string, key string, label string, _group string, _p string, _of string, _salt string, "
          "_part string, _copy string")
SYLLABLES = "an be co du el fi go ha in jo ka lu me no or pa qu ri so tu ve wy éx üb".split()


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def texts(seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " \t\n", "one", "Two words", "x" * 3000, "ab " * 400, "don't STOP now, <|endoftext|>"]
    passage = prose(rng, 40)
    for i in range(24):
        text = prose(rng, rng.randint(5, 300))
        out.append(text if i % 3 else f"{text}\n{passage} {prose(rng, 20)}")
        if i % 4 == 0:
            changed = text.split(" ")
            changed[len(changed) // 2] = "changed"
            out += [text, " ".join(changed), text.upper()]
    return [*out, prose(rng, 30_000)]


def documents(spark, rows=None):
    """Documents 0, 3, 6, ...; the last row is there twice."""
    rows = [(3 * i, t, "en" if i % 5 else None, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(texts())] if rows is None else rows
    rows = rows + rows[-1:]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), *["clash"] * 13) for r in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)

"""Synthetic document generators and shared helpers for the corpus tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ke di lo mu ná pe ri so tu vä wo".split()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, count=80):
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def make_document(doc_id, text, source="web"):
    return doc_id, text, "xx", source, None if text is None else len(text)


def collect_rows(df):
    return df.toArrow().to_pylist()


def sort_rows(rows):
    return sorted(rows, key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))

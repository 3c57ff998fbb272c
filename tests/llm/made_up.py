"""Synthetic texts and DataFrames for tests, including malformed inputs."""

import random

from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "bb": "sch ung keit ei ch ä ü ß ge be ver lich tz pf au ie".split(),
    "cc": "ка ро ми ту ле на во ст пр ой ый ще".split(),
}


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return a near-duplicate of `text` with `num_edits` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "12 345 ... !?",
    "a\0b \0 \0\0 a\x1cb a\x85b no\u00a0break\u2003wide\u3000end\u2028",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301x ﬁn 😀😀 漢字かな交じり文",
    "it's they're WE'LL ''s !'s 'd'd rock'n'roll ' ",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|><|endoftext|>'s <|endof",
    "line\nline\n\nline \nline\r\nline\r\n \n \n",
    "a" * 30_000,
    "ab " * 5_000,
    "é漢" * 700,
    generate_text(1, 30_000),
    generate_text(2, 120) + "\n" + generate_text(2, 120),
]


def documents(spark, texts, num_partitions=3):
    """Create a (doc_id, text) DataFrame from a dict or an iterable of pairs."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def make_edge_case_documents(spark, *conflicting_columns):
    """Return a DataFrame with edge-case texts, null and duplicate ids and extra columns, and the expected text per id."""
    texts = dict(enumerate(EDGE_CASE_TEXTS, -3)) | {
        2**63 - 1: generate_text(3, 80),
        -(2**63): generate_text(3, 80),
        100: generate_text(4, 80),
    }
    rows = [
        *texts.items(),
        (100, texts[100]),
        (100, None),
        (100, ""),
        (None, texts[100]),
        (None, None),
    ]
    extra_columns = [
        "count",
        "row",
        "size",
        "salt",
        "start",
        "node",
        "odd.name",
        *conflicting_columns,
    ]
    return (
        documents(spark, rows).withColumns(
            {name: F.lit("extra") for name in extra_columns}
        ),
        texts,
    )

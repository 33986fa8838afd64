"""Small corpora and helpers for testing the training-data operators. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é\u00a0x \u2003y\x1cz\x85",
    "\U0001f600 \U00010400 a\x00b",
    "12 34 ... !!",
    "same line\nsame line\r\n\n\nsame line\n \n ",
    "<|endoftext|> it's  'll\n\n  x.",
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "size",
    "key",
    "kept",
    "score",
    "shard",
    "offset",
    "rate",
    "_fields",
    "_key",
    "a.b",
]


def generate_text(seed, n_words):
    """Generate random text without repeated phrases, different for each seed."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mo",
        "sé",
        "lun",
        "pe",
        "ko",
        "vi",
        "dra",
        "su",
        "ne",
        "ol",
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_corpus(spark, texts, **columns):
    """Build a documents DataFrame with IDs starting at 0; other columns can be passed as lists."""
    nulls = [None] * len(texts)
    records = zip(
        columns.get("doc_id", range(len(texts))),
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        (None if text is None else len(text) for text in texts),
    )
    return spark.createDataFrame(list(records), DOCUMENTS_SCHEMA)


def make_edge_case_corpus(spark):
    """Build a corpus with edge-case and long texts, null IDs, duplicates and column conflicts."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(2, 80),
        None,
    ]
    doc_ids = [*range(len(texts) - 4), 70, 70, None, None]
    return spark.createDataFrame(
        [
            (*row, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in make_corpus(spark, texts, doc_id=doc_ids).collect()
        ],
        ", ".join(
            [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
        ),
    )


def write_warehouse(docs_df, folder):
    """Write the documents to a warehouse folder and return its path."""
    docs_df.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_adds_columns(input_df, output_df, *added_cols):
    """Assert that rows differ only in the added columns, which overwrite any of the same name."""
    other_cols = [name for name in input_df.columns if name not in added_cols]
    assert sorted(output_df.columns) == sorted([*other_cols, *added_cols])
    assert all(
        row[name] != "extra"
        for row in output_df.select(*added_cols).collect()
        for name in added_cols
    )
    quoted_cols = [f"`{name}`" for name in other_cols]
    assert sorted(map(repr, output_df.select(quoted_cols).collect())) == sorted(
        map(repr, input_df.select(quoted_cols).collect())
    )


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InArrow|InPandas", plan)

"""Small test corpora and shared helpers. All text, including any PII, is synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba ce di fo gu ha ji ko lu mé na ño pi ra so tu ve wa ßi ző".split()


def generate_words(count, seed):
    """Return a list of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(count)
    ]


def text(count, seed):
    return " ".join(generate_words(count, seed))


def make_documents_df(spark, rows, **extra_columns):
    """Build a three-partition DataFrame from (doc_id, text) pairs, plus constant extra columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([body for _, body in rows], pa.string()),
    }
    columns |= {
        name: pa.array([value] * len(rows), pa.string())
        for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def conflicting_columns(*names):
    """Return columns for collision tests: ``names``, operator-internal names and a dotted name."""
    default_names = [
        "doc_key",
        "TEXT_KEY",
        "computed",
        "row",
        "start",
        "words",
        "label",
        "a.b",
    ]
    return dict.fromkeys([*default_names, *names], "extra")


def edge_case_rows():
    """Return null and duplicate ids, duplicate rows, and null, empty, blank, short and long text."""
    shared_text = text(120, "shared")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, "one"),
        (9005, "\ufeff😀 漢字\xa0é\u0301 \x00 İß\u2028x\x1cy"),
        (None, shared_text),
        (None, text(70, "no id")),
        (None, None),
        (9006, shared_text),
        (9006, shared_text),
        (9006, text(90, "same id")),
        (9007, shared_text),
        (-(2**63) + 1, text(60, "least")),
        (2**63 - 1, text(60, "least")),
        (9008, f"{text(180_000, 'long')} {shared_text}"),
    ]


def collect_sorted_rows(df, *columns):
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    """Sort rows by ``repr`` for a null-safe ordering."""
    return sorted(rows, key=repr)


def read_document_rows(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in documents.select("doc_id", "text").collect()]


def assert_extra_columns_preserved(df, extra_columns, output_columns):
    for row in df.select(
        *(f"`{name}`" for name in extra_columns if name not in output_columns)
    ).collect():
        assert set(row) == {"extra"}
    assert len(set(df.columns)) == len(df.columns)
    assert set(df.columns) == {"doc_id", "text", *extra_columns, *output_columns}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_true_runs(flags):
    """Return the start and exclusive end index of each run of true values."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))

"""The whole corpus pipeline on made-up documents with odd rows."""

import os

import numpy as np
import pytest

import corpus_pipeline
from procura.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows() -> list[tuple]:
    english = ["the house stands near the river", "people walk there with their dogs", "we like to read old books", "rain falls on the green hills"]
    german = ["das haus steht am fluss", "leute gehen dort mit ihren hunden", "wir lesen gern alte buecher", "regen faellt auf die gruenen huegel"]
    texts = [(f"{' '.join(lines[(i + k) % 4] for k in range(1 + i % 9))} {'x' * (i % 5 + 1)}{i}", name) for i in range(60) for lines, name in ((english, "en"), (german, "de"))]
    rows = [(i, text, lang, ["a", "b", None][i % 3], len(text)) for i, (text, lang) in enumerate(texts)]
    # A made-up password, a copy, a repeated row, and texts without a language.
    rows.append((500, "the house has password = hunter2hunter2 near the river " * 3, "en", "a", 10))
    rows.append((501, rows[8][1], "en", "b", None))
    return [*rows, rows[4], (502, None, None, None, None), (503, "", None, "a", 0), (504, "12 34", None, "b", 5), (None, "people walk there", "en", "a", None)]


@pytest.fixture(scope="module")
def stages(spark):
    """The documents after each stage, and the packed sequences."""
    docs, results = spark.createDataFrame(made_up_rows(), SCHEMA), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        results.append(docs)
    return results


def test_stages_decide_about_odd_rows(stages):
    known, distinct, masked, mixed, packed = stages
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    assert not {502, 503, 504} & set(ids(known)) and {500, 501, 4, None} <= set(ids(known))
    assert ids(distinct).count(4) == 1 and 501 not in ids(distinct)
    assert sorted(map(str, ids(masked))) == sorted(map(str, ids(distinct)))
    assert "hunter2" not in " ".join(r.text for r in masked.collect())
    assert set(ids(mixed)) <= set(ids(masked)) and all(df.columns == known.columns for df in stages[:4])
    assert set(ids(packed)) == set(ids(mixed))


def test_packed_sequences_hold_the_mixed_documents(stages):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    expected = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in stages[3].collect())
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in stages[4].collect()) == expected


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

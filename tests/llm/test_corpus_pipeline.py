"""The whole corpus pipeline on a small made-up folder."""

import os
import random
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from zoneflow.llm import exact_copies, jaccard_join

WORDS = ["river", "stone", "market", "window", "garden", "letter", "winter", "engine", "harbour", "music", "paper", "silver"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain prose rated good, runs of symbols rated poor, with exact and near copies and odd rows."""
    draw = random.Random(4)
    good = [" ".join(draw.choices(WORDS, k=150)) + "." for _ in range(40)]
    poor = [" ".join("".join(draw.choices("#$%&*@0", k=6)) for _ in range(150)) for _ in range(40)]
    near = good[0].split(" ")
    near[70] = "changed"
    texts = [*good, *poor, good[1].replace(" ", "\n"), " ".join(near), None, ""]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", ["a", "b", None][i % 3], True) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, accepted boolean")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_poor_documents_and_copies_go_and_the_rest_is_encoded(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert not kept & set(range(40, 80))
    assert len(kept & {0, 81}) <= 1 and len(kept & {1, 80}) <= 1
    assert len(kept & set(range(2, 40))) >= 20
    assert all(r["restored"] for r in rows)
    assert all(len(r["pieces"]) > 100 for r in rows if r["doc_id"] < 80)


def test_each_stage_returns_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.mark.parametrize("drop_copies", [exact_copies.drop_exact_copies, jaccard_join.drop_near_copies])
def test_texts_kept_for_the_result_take_less_disk_than_the_input(spark, tmp_path, drop_copies):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=400)) for _ in range(500)]  # made up for the test
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    result = drop_copies(spark.read.parquet(f"{tmp_path}/docs"))
    assert result.count() == 500
    kept = sum(os.path.getsize(unquote(urlparse(f).path)) for f in result.inputFiles())
    plain = sum(f.stat().st_size for f in (tmp_path / "docs").glob("*.parquet"))
    assert kept < 0.8 * plain

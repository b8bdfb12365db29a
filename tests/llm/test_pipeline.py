"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from hearthlog.llm.token_shards import TokenShards
from tests.llm.support import make_df, make_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_ITEM = make_text(999, 30)


def write_corpus(spark, folder, rows) -> str:
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, make_text(n, 200), "xx" if n else None, "web" if n < 54 else None)
        for n in range(60)
    ]
    unknown_lang_rows = [
        (100, None, None, None),
        (101, "", "xx", "web"),
        (102, "совсем другой язык " * 20, None, "web"),
    ]
    duplicate_rows = [
        clean_rows[1],
        (200, make_text(2, 200), "xx", None),
        (201, f"{make_text(3, 195)} the end", "xx", "web"),
    ]
    contaminated_rows = [
        (
            300,
            f"{make_text(300, 90)} {BENCHMARK_ITEM} {make_text(301, 90)}",
            "xx",
            "web",
        )
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + unknown_lang_rows + duplicate_rows + contaminated_rows,
    )
    out_dir = tmp_path / "out"
    output_rows = (
        corpus_pipeline.run(spark, data_dir, str(out_dir)).orderBy("start").collect()
    )

    def read_doc_ids(stage: str) -> list[int]:
        stage_df = spark.read.parquet(str(out_dir / stage))
        assert stage_df.columns == make_df(spark, [], DOCUMENT_SCHEMA).columns
        return sorted(row.doc_id for row in stage_df.collect())

    assert read_doc_ids("language_id") == sorted(
        row[0] for row in clean_rows + duplicate_rows + contaminated_rows
    )
    assert read_doc_ids("near_dedup") == [*range(60), 300]
    assert read_doc_ids("decontamination") == [*range(60)]
    sample_counts = Counter(read_doc_ids("mixing"))
    assert sum(sample_counts[n] for n in range(54)) < 50 and all(
        sample_counts[n] >= 2 for n in range(54, 60)
    )
    assert [row.doc_id for row in output_rows] == read_doc_ids("mixing")
    assert [row.start for row in output_rows] == [
        0,
        *accumulate(row.n_tokens for row in output_rows[:-1]),
    ]
    assert TokenShards(spark, str(out_dir / "shards")).count([0]).first().n == len(
        output_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()

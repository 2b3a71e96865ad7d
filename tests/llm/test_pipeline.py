from collections import Counter

import corpus_pipeline
from tests.llm.corpora import make_near_duplicate, generate_text
from tracklake.frames import create_small_df
from tracklake.llm.__main__ import main
from tracklake.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, odd):
    clean = {n: generate_text(n, 120) for n in range(100, 160)}
    injected = {
        200: "# | " * 50,
        201: clean[100],
        202: make_near_duplicate(clean[101], 0, 1),
    }
    rows = [(n, text, "ab"[n % 2]) for n, text in (clean | injected).items()]
    extra_df = create_small_df(spark, rows, "doc_id long, text string, source string")
    docs = odd.unionByName(extra_df, allowMissingColumns=True)
    id_counts = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == odd.columns
        docs = materialize(stage(spark, docs, "unused"))
        per_doc_df = docs.where("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in per_doc_df.select("doc_id").collect()
        )

    distinct = Counter([*clean, 6, 8, 8, None, -(2**62)])
    assert id_counts["quality_rules"] == distinct + Counter([6, 7, 201, 202])
    assert id_counts["exact_dedup"] == distinct + Counter([202])
    assert id_counts["jaccard_join"] == distinct
    assert (
        set(id_counts["source_mix"]) < set(distinct)
        and max(id_counts["source_mix"].values()) > 2
    )
    assert id_counts["packing"] == id_counts["source_mix"]


def test_cli_runs_query(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    main(["exact-duplicates", str(tmp_path), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == odd.count()


def test_pipeline_handles_empty_input(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "sequence_id", "ids"} < set(
        result.columns
    )

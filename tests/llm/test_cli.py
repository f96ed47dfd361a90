import pytest
from pyspark.errors import AnalysisException

from tailback.llm.cli import main
from tailback.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tailback.llm.token_files import read_token_files
from tests.builders import column, tuples
from tests.llm.corpus import generate_text

FIRST, SECOND, SHARED = (generate_text(seed, 100) for seed in range(3))
ROWS = [
    (1, f"{FIRST}\n{SHARED}"),
    (2, f"{FIRST}\n{SHARED}"),
    (3, f"{SHARED} {SECOND}"),
    (4, "no"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that reads an earlier output and writes to a directory named after the command."""
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(
        f"{tmp_path}/crawl"
    )

    def run_command(command: str, source: str = "crawl") -> str:
        output = f"{tmp_path}/{command.split()[0]}"
        main([*command.split(), "--input", f"{tmp_path}/{source}", "--output", output])
        return output

    return run_command


def test_chained_commands_convert_crawl_to_shards(
    spark, run, tokenizer_dir, library_ids
):
    run("filter")
    run("deduplicate", "filter")
    cleaned = tuples(
        spark.read.parquet(run("cut-repeats", "deduplicate")), "doc_id", "text"
    )
    assert cleaned == [(1, f"{FIRST}\n"), (3, f" {SECOND}")]
    run(
        f"pack --tokenizer {tokenizer_dir / BYTE_TOKENIZER} --end-id 0 --window 64",
        "cut-repeats",
    )
    sequences = spark.read.parquet(run("shard --shards 2", "pack")).collect()
    assert {(row.shard, len(row.ids)) for row in sequences} == {(0, 256), (1, 256)}
    expected_token_count = sum(len(library_ids(text)) + 1 for _, text in cleaned)
    assert sum(sum(row.lengths) for row in sequences) == expected_token_count


def test_token_ids_round_trip(spark, run, tokenizer_dir, library_ids):
    model_option = f"--model {tokenizer_dir / PIECE_MODEL}"
    run(f"encode {model_option}")
    assert (
        tuples(
            spark.read.parquet(run(f"decode {model_option}", "encode")),
            "doc_id",
            "text",
        )
        == ROWS
    )
    output_dir = run(
        f"token-files --tokenizer {tokenizer_dir / BYTE_TOKENIZER} --end-id 2"
    )
    lengths = column(read_token_files(spark, output_dir), "n_tokens", "doc_id")
    assert lengths == [len(library_ids(text)) + 1 for _, text in ROWS]


def test_reports_cover_all_documents_and_do_not_overwrite_output(spark, run, tmp_path):
    for command in (f"score --trusted {tmp_path}/crawl", "licenses", "fingerprint"):
        assert tuples(spark.read.parquet(run(command)), "doc_id", "text") == ROWS
    ablations_df = spark.read.parquet(f"{run('ledger')}/ablations").where(
        "regained_docs > 0"
    )
    assert set(column(ablations_df, "rule")) == {"too_few_words"}
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint")

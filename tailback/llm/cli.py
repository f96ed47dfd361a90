"""CLI for the corpus operators. Each command reads a Parquet table and writes a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tailback.cli.arguments import add_command
from tailback.llm import (
    licenses,
    near_duplicates,
    order_minhash,
    packing,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sentence_pieces,
    sharding,
    token_files,
)
from tailback.session import build_session

_DEFAULT_HELP = "default: %(default)s"
_TOKENIZER_HELP = "JSON file of the tokenizers library"
_PIECE_MODEL_HELP = "SentencePiece model file"
_POLICIES_BY_VERSION = {policy.version: policy for policy in quality_rules.POLICIES}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tailback.llm", description="Prepare text for language models."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_subcommand(
        name: str, handler: Callable, **path_args: str
    ) -> ArgumentParser:
        return add_command(
            subparsers,
            name,
            handler,
            input="Parquet table",
            output="new folder",
            **path_args,
        )

    add_subcommand("ledger", _run_rule_audit)
    add_subcommand("filter", _run_filter).add_argument(
        "--policy",
        choices=_POLICIES_BY_VERSION,
        default=quality_rules.STANDARD_POLICY.version,
        help=_DEFAULT_HELP,
    )
    add_subcommand(
        "score", _run_score, trusted="Parquet table of documents known to be good"
    ).add_argument(
        "--sample-docs",
        type=int,
        default=quality_classifier.SAMPLE_DOCS,
        help=_DEFAULT_HELP,
    )
    add_subcommand("licenses", _run_license_scan)
    add_subcommand("fingerprint", _run_fingerprint)
    add_subcommand("deduplicate", _run_deduplicate).add_argument(
        "--threshold",
        type=float,
        default=near_duplicates.SimilarityConfig.threshold,
        help=_DEFAULT_HELP,
    )
    add_subcommand("cut-repeats", _run_remove_repeats).add_argument(
        "--min-bytes", type=int, default=400, help=_DEFAULT_HELP
    )
    add_subcommand("encode", _run_encode, model=_PIECE_MODEL_HELP)
    add_subcommand("decode", _run_decode, model=_PIECE_MODEL_HELP)
    pack_parser = add_subcommand("pack", _run_pack, tokenizer=_TOKENIZER_HELP)
    pack_parser.add_argument("--window", type=int, default=1024, help=_DEFAULT_HELP)
    for subparser in (
        pack_parser,
        add_subcommand("token-files", _run_token_files, tokenizer=_TOKENIZER_HELP),
    ):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="follows each document"
        )
    shard_parser = add_subcommand("shard", _run_shard)
    shard_parser.add_argument("--shards", type=int, required=True)
    shard_parser.add_argument("--seed", type=int, default=0, help=_DEFAULT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(f"tailback.llm {options.command}", options.master)
    options.run(spark.read.parquet(options.input), options)


def _run_rule_audit(docs: DataFrame, options: Namespace) -> None:
    """Write rule failures to the `ledger` audit table and each rule's impact to `ablations`."""
    audit_df = quality_rules.write_audit_table(docs, f"{options.output}/ledger")
    quality_rules.compute_ablations(audit_df).write.parquet(
        f"{options.output}/ablations"
    )


def _run_filter(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that pass the selected quality policy."""
    quality_rules.filter_by_policy(
        docs, _POLICIES_BY_VERSION[options.policy]
    ).write.parquet(options.output)


def _run_score(docs: DataFrame, options: Namespace) -> None:
    """Score quality with a classifier trained on trusted documents versus the input."""
    trusted_docs = docs.sparkSession.read.parquet(options.trusted)
    model = quality_classifier.fit_quality_model(
        trusted_docs, docs, options.sample_docs
    )
    quality_classifier.with_quality_score(docs, model).write.parquet(options.output)


def _run_license_scan(docs: DataFrame, options: Namespace) -> None:
    """Add the licenses that each document declares."""
    licenses.with_licenses(docs, licenses.fit_license_model(docs)).write.parquet(
        options.output
    )


def _run_fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Add an Order MinHash fingerprint, a locality-sensitive hash for edit distance."""
    order_minhash.with_fingerprint(docs).write.parquet(options.output)


def _run_deduplicate(docs: DataFrame, options: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    config = near_duplicates.SimilarityConfig(threshold=options.threshold)
    near_duplicates.drop_near_duplicates(docs, config).write.parquet(options.output)


def _run_remove_repeats(docs: DataFrame, options: Namespace) -> None:
    """Remove long substrings that occur more than once in the corpus."""
    repeated_spans.remove_repeats(docs, options.min_bytes).write.parquet(options.output)


def _run_encode(docs: DataFrame, options: Namespace) -> None:
    """Add the SentencePiece token IDs of each text."""
    sentence_pieces.with_piece_ids(docs, options.model).write.parquet(options.output)


def _run_decode(rows: DataFrame, options: Namespace) -> None:
    """Add the text decoded from each row's SentencePiece token IDs."""
    sentence_pieces.with_decoded_text(rows, options.model).write.parquet(options.output)


def _run_pack(docs: DataFrame, options: Namespace) -> None:
    """Pack documents into fixed-length token sequences, padded with the end-of-document ID."""
    chunks = packing.pack_documents(
        docs, options.tokenizer, options.end_id, options.window
    )
    packing.assemble_sequences(chunks, options.end_id, options.window).write.parquet(
        options.output
    )


def _run_token_files(docs: DataFrame, options: Namespace) -> None:
    """Write the token IDs of all documents as Simple-8b files."""
    token_files.write_token_files(
        docs, options.output, options.tokenizer, options.end_id
    )


def _run_shard(rows: DataFrame, options: Namespace) -> None:
    """Shuffle any table uniformly into shards with equal row counts."""
    sharded = sharding.shuffle_into_shards(rows, options.shards, options.seed)
    sharding.write_shards(sharded, options.output)

"""The command line of the corpus operators. Each reads Parquet tables and writes a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.llm import packing
from vitalpanel.llm.chosen_path import Forest
from vitalpanel.llm.decontamination import ITEM_FIELDS, drop_contaminated, split_items
from vitalpanel.llm.html_text import extract_main_text
from vitalpanel.llm.language import LanguageModel, identify_languages
from vitalpanel.llm.near_duplicates import SHINGLE_WORDS, drop_near_duplicates
from vitalpanel.llm.personal_data import SpanModel, redact_personal_data
from vitalpanel.llm.queries import NEIGHBOURS
from vitalpanel.llm.secret_scan import SecretForest, scan_secrets
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from vitalpanel.llm.vector_search import PivotIndex, quantise_vectors
from vitalpanel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. An output folder that exists already is an error and stays as it is."""
    args = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session("vitalpanel.llm", settings)
    tables = [spark.read.parquet(getattr(args, name)) for name in args.tables]
    args.command(args, *tables).write.parquet(args.output)


def urls(args: Namespace, pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add a verdict on each url, learning from a table of url and is_blocked."""
    rules = []
    for verdict in (BLOCK, ALLOW):
        for name in getattr(args, verdict):
            host, slash, path = name.partition("/")
            rules.append(Rule(verdict, host.lower(), slash + path))
    return classify_urls(pages, UrlModel.fit(labelled), rules)


def extract(args: Namespace, pages: DataFrame) -> DataFrame:
    """Replace each page's html by the text of its article."""
    return extract_main_text(pages).drop("html")


def languages(args: Namespace, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add each text's language and spans, learning from a table of text and lang."""
    return identify_languages(docs, LanguageModel.fit(labelled))


def deduplicate(args: Namespace, docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(
        docs,
        shingle_words=args.shingle_words,
        forest=Forest(args.threshold),
        id_col=args.id_col,
    )


def decontaminate(args: Namespace, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold an item, given as item_id with question and answer or text."""
    is_split = set(ITEM_FIELDS) <= set(benchmark.columns)
    return drop_contaminated(docs, benchmark if is_split else split_items(benchmark))


def redact(args: Namespace, docs: DataFrame) -> DataFrame:
    """Replace personal data by marks."""
    return redact_personal_data(docs, SpanModel.fit(docs), length_col=args.length_col)


def secrets(args: Namespace, docs: DataFrame, findings: DataFrame) -> DataFrame:
    """List the credentials, learning from a table of value, before, after, path and is_secret."""
    forest = SecretForest.fit(findings)
    return scan_secrets(docs, forest, id_col=args.id_col, path_col=args.path_col)


def count(args: Namespace, docs: DataFrame) -> DataFrame:
    """Add each text's bytes and tokens."""
    return count_tokens(docs, args.tokenizer)


def pack(args: Namespace, docs: DataFrame) -> DataFrame:
    """Tokenise the documents and write them as training sequences."""
    pieces = packing.tokenize_and_chunk(
        docs,
        args.tokenizer,
        capacity=args.capacity,
        end_id=args.end_id,
        id_col=args.id_col,
    )
    return packing.assemble_sequences(
        packing.pack_chunks(pieces, capacity=args.capacity)
    )


def search(args: Namespace, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """List each query's highest inner products; both tables have vec_id and embedding."""
    return PivotIndex.build(quantise_vectors(vectors)).search(
        quantise_vectors(queries), args.top
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m vitalpanel.llm", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True)

    def add(command: Callable[..., DataFrame], *tables: str) -> ArgumentParser:
        subcommand = subcommands.add_parser(command.__name__, help=command.__doc__)
        subcommand.set_defaults(command=command, tables=tables)
        for path in (*tables, "output"):
            subcommand.add_argument(path)
        return subcommand

    judging = add(urls, "pages", "labelled")
    add(extract, "pages")
    add(languages, "docs", "labelled")
    deduplicating = add(deduplicate, "docs")
    add(decontaminate, "docs", "benchmark")
    redacting = add(redact, "docs")
    scanning = add(secrets, "docs", "findings")
    counting = add(count, "docs")
    sequencing = add(pack, "docs")
    searching = add(search, "vectors", "queries")

    for verdict in (ALLOW, BLOCK):
        judging.add_argument(
            f"--{verdict}", action="append", default=[], metavar="HOST[/PATH]"
        )
    for keyed in (deduplicating, scanning, sequencing):
        keyed.add_argument(
            "--id-col", default="doc_id", help="the column of the documents' ids"
        )
    for tokenising in (counting, sequencing):
        tokenising.add_argument(
            "--tokenizer", required=True, help="a tokenizer's JSON file"
        )
    deduplicating.add_argument("--shingle-words", type=int, default=SHINGLE_WORDS)
    deduplicating.add_argument("--threshold", type=float, default=Forest.threshold)
    redacting.add_argument("--length-col", help="a column of text lengths to correct")
    scanning.add_argument("--path-col", help="the column of the documents' file paths")
    sequencing.add_argument("--capacity", type=int, default=packing.SEQUENCE_CAPACITY)
    sequencing.add_argument(
        "--end-id", type=int, default=0, help="the id after each document"
    )
    searching.add_argument("--top", type=int, default=NEIGHBOURS, help="hits per query")
    return parser

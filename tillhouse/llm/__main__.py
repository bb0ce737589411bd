"""Run a corpus query on a folder of tables, and write its result to a new Parquet folder."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.score_quality,
        queries.score_toxicity,
        queries.filter_page_urls,
        queries.link_similar_documents,
        queries.encode_and_decode,
        queries.count_paragraph_tokens,
        queries.pack_sequences,
        queries.store_token_ids,
        queries.search_exactly,
        queries.search_graphs,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tillhouse.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name:<24} {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--source", required=True, help="holds the tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--store", help="new folder in which store_token_ids keeps its store"
    )
    args = parser.parse_args(argv)
    if args.store and QUERIES[args.name] is not queries.store_token_ids:
        parser.error(f"{args.name} writes no store")
    paths = (args.source, args.store) if args.store else (args.source,)
    QUERIES[args.name](build_session(), *paths).write.parquet(args.output)


if __name__ == "__main__":
    main()

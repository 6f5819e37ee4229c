"""Run one named query: ``python -m roomcast.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse

from roomcast.llm import queries
from roomcast.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.fertility_verdicts,
        queries.warc_round_trip,
        queries.near_duplicate_components,
        queries.piece_encodings,
        queries.suffix_tree_scores,
        queries.quality_scores,
        queries.document_token_counts,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.hard_negative_triples,
        queries.phrase_collocations,
        queries.simhash_components,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="roomcast.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", help="new folder for the result; else the first rows are shown"
    )
    args = parser.parse_args()
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()

"""Run a single corpus operator on the documents in a directory."""

from shelfcast.cli import main
from shelfcast.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.license_scan,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.personal_data_surrogates,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.near_duplicates,
        queries.document_fingerprints,
        queries.language_predictions,
        queries.packed_sequences,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, about=__doc__)

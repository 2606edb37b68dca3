"""CLI entry point for the text operators: ``python -m tillhouse.llm <job> <corpus folder> [options]``."""

from tillhouse.cli import main
from tillhouse.llm import jobs

JOBS_BY_AREA = {
    "Scores and filters": (
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.quality_verdicts,
    ),
    "Sensitive content": (jobs.secret_findings, jobs.personal_data_spans),
    "Copies": (jobs.document_sketches, jobs.near_duplicate_classes),
    "Training input": (
        jobs.formatted_conversations,
        jobs.source_mix,
        jobs.packed_pieces,
    ),
}

if __name__ == "__main__":
    main(areas=JOBS_BY_AREA)

"""Command-line entry point: ``python -m tidegauge.llm JOB --input FOLDER [--output FOLDER]``."""

from tidegauge.__main__ import main
from tidegauge.llm.document_dedup import exact_dedup, simhash_dedup
from tidegauge.llm.embedding_dedup import embedding_dedup
from tidegauge.llm.html_extraction import html_extraction
from tidegauge.llm.mixing import source_mix
from tidegauge.llm.sentence_pieces import sentencepiece_round_trip
from tidegauge.llm.source_divergence import source_divergence
from tidegauge.llm.substring_dedup import substring_dedup
from tidegauge.llm.tokens import best_fit_packing, token_files
from tidegauge.llm.toxicity import toxicity
from tidegauge.llm.url_filter import url_filter
from tidegauge.llm.whitening import embedding_whitening

JOBS = {
    "html_extraction": html_extraction,
    "url_filter": url_filter,
    "toxicity": toxicity,
    "exact_dedup": exact_dedup,
    "simhash_dedup": simhash_dedup,
    "embedding_dedup": embedding_dedup,
    "substring_dedup": substring_dedup,
    "source_mix": source_mix,
    "best_fit_packing": best_fit_packing,
    "token_files": token_files,
    "sentencepiece_round_trip": sentencepiece_round_trip,
    "source_divergence": source_divergence,
    "embedding_whitening": embedding_whitening,
}

if __name__ == "__main__":
    main(jobs=JOBS)

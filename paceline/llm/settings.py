"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

N_SHARDS = 16
# Lines found in at least ten documents are boilerplate; even the first occurrence is dropped.
LINE_DEDUP_OPTIONS = {"min_documents": 10, "keep_first": False}
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 1"
IS_SEARCH_QUERY = "vec_id % 20 = 0"
N_NEIGHBOURS = 20
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
COLLOCATION_PARAMS = {
    "min_count": 30,
    "max_words": 4,
    "absorbed_percent": 80,
    "top": 2000,
}
REPEATED_RUN_PARAMS = {"min_length": 6, "min_repeats": 4}
PACKING_PARAMS = {"window": 2048, "end_id": 1, "alike_by": ("lang",)}


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the sequence-packing tokenizer in ``directory`` or ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def get_ranks_path(directory: str | None = None) -> str:
    """Return the path of the multilingual BPE vocabulary in ``directory`` or ``TOKENIZER_DIR``."""
    return os.path.join(
        directory or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )

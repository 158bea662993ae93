"""Tests for driver memory usage during packing."""

from __future__ import annotations

import os
import re
from pathlib import Path

from paceline.llm import packing, tokens
from paceline.llm.settings import get_tokenizer_path
from tests.llm.corpus import make_documents


def test_tokenizer_is_built_only_on_workers(spark, tokenizer, monkeypatch):
    driver_pid = os.getpid()
    original_check = tokens._is_plain_byte_bpe

    def fail_on_driver(built_tokenizer):
        if os.getpid() == driver_pid:
            raise RuntimeError("the driver built the tokenizer")
        return original_check(built_tokenizer)

    monkeypatch.setattr(tokens, "_is_plain_byte_bpe", fail_on_driver)
    chunks = packing.pack_documents(
        make_documents(spark, ["two words"]), get_tokenizer_path(), 1, 1
    )
    ids = [
        int.from_bytes(chunk.ids, "little")
        for chunk in chunks.orderBy("start").collect()
    ]
    assert ids == [*tokenizer.encode("two words", add_special_tokens=False).ids, 1]


def test_packing_releases_freed_jvm_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    smaps_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/smaps")
    block_size = 100_000
    docs = make_documents(spark, ["two words"])
    blocks = [platform.allocateMemory(block_size) for _ in range(4000)]

    def get_resident_bytes() -> int:
        """Return the RSS of the memory mappings that contain the blocks, excluding the JVM heap."""
        mappings = re.findall(
            r"^(\w+)-(\w+) .*?^Rss: +(\d+)", smaps_path.read_text(), re.M | re.S
        )
        rss_by_span = {
            range(int(start, 16), int(end, 16)): int(kb) << 10
            for start, end, kb in mappings
        }
        return sum(
            rss
            for span, rss in rss_by_span.items()
            if any(address in span for address in blocks)
        )

    for block in blocks:
        platform.setMemory(block, 1, block_size)
    # Keep some blocks allocated so libc does not automatically release adjacent freed blocks to the OS.
    retained_blocks = set(blocks[::50])
    for block in set(blocks) - retained_blocks:
        platform.freeMemory(block)
    rss_before = get_resident_bytes()
    packing.pack_documents(docs, get_tokenizer_path(), 1, 1)
    rss_after = get_resident_bytes()
    for block in retained_blocks:
        platform.freeMemory(block)
    assert rss_before - rss_after > block_size * len(blocks) / 2

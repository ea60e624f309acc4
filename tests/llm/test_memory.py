"""Tests that a reused Python worker does not leak memory across tasks."""

import os
import random
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa

from twinprint.llm import tokens


def megabytes_held_after_tokenizing(seed: int) -> float:
    rng = random.Random(seed)
    texts = pa.array("".join(rng.choices(ascii_lowercase, k=12)) for _ in range(20_000))
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    list(tokens._encode_words(tokens._load(tokenizer_json), texts))
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        first_rss_mb, *_, last_rss_mb = worker.map(
            megabytes_held_after_tokenizing, range(8)
        )
    assert last_rss_mb - first_rss_mb < 10

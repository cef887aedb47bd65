"""A compacted vault holds the same rows, goes on as before, and lets searches skip files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from vaultline.operators.staging import with_packed_keys, with_unpacked_keys


def test_packed_keys_are_short_and_come_back(spark):
    texts = ["0" * 32, "d41d8cd98f00b204e9800998ecf8427e", "D41D8CD98F00B204E9800998ECF8427E", "d41d8cd98f00b204e9800998ecf8427e\n", "", "p", "é" * 8, None]
    rows = spark.createDataFrame([(t,) for t in texts], "user_pk string")
    packed = with_packed_keys(rows)
    assert [r[0] for r in with_unpacked_keys(packed).collect()] == texts
    assert [len(r[0]) for r in packed.limit(2).collect()] == [16, 16]

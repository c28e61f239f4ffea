"""Allow or block URLs by host and path rules, looked up in a sorted digest array.

The rules are stored as sorted 64-bit xxhash keys beside their full texts.
Executors memory-map both files, look keys up by vectorised binary search and
compare the stored text, so that two texts with one digest are never confused.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AFTER_SCHEME = r"(?s)^.*?://"


class Rule(NamedTuple):
    """A verdict for a host, all its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty for null or without one."""
    host = F.regexp_extract(url, AFTER_SCHEME + r"([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME + r"[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleFiles:
    """A rule list as memory-mapped arrays: keys, text offsets, texts and verdicts."""

    PARTS = ("keys", "ends", "texts", "blocks")

    def __init__(self, folder: str, name: str):
        self.keys, self.ends, self.texts, self.blocks = (
            np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r") for part in self.PARTS
        )

    @staticmethod
    def write(rules: Iterable[Rule], folder: str, name: str) -> list[str]:
        texts = {(rule.host + rule.path).encode(): rule.verdict == "block" for rule in rules}
        order = sorted(texts, key=lambda text: (xxhash.xxh64_intdigest(text), text))
        arrays = {
            "keys": np.array([xxhash.xxh64_intdigest(text) for text in order], dtype=np.uint64),
            "ends": np.cumsum([0, *map(len, order)]),
            "texts": np.frombuffer(b"".join(order) or b"\0", dtype=np.uint8),
            "blocks": np.array([texts[text] for text in order], dtype=bool),
        }
        for part, array in arrays.items():
            np.save(f"{folder}/{name}-{part}.npy", array)
        return [f"{folder}/{name}-{part}.npy" for part in RuleFiles.PARTS]

    def text(self, place: int) -> bytes:
        return self.texts[self.ends[place] : self.ends[place + 1]].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The place of each text in the list, -1 where it isn't there."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype=np.uint64, count=len(texts))
        places = np.searchsorted(self.keys, digests)
        found = np.full(len(texts), -1)
        hits = np.flatnonzero(self.keys[np.minimum(places, len(self.keys) - 1)] == digests) if len(self.keys) else []
        for i in hits:
            place = places[i]
            while place < len(self.keys) and self.keys[place] == digests[i]:
                if self.text(place) == texts[i]:
                    found[i] = place
                place += 1
        return found


def probes(host: str, path: str, most_labels: int, path_lengths: list[int]) -> list[bytes]:
    """Texts of all rules that would fit: parent domains of up to ``most_labels`` labels with each stored length of path."""
    labels = host.rsplit(".", most_labels)[-most_labels:]
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    return [(h + start).encode() for h in hosts for start in starts]


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """A verdict per page: page_id, host, path, rule, verdict.

    The longest fitting rule decides; ``rule`` is its host and path, null where
    none fits and the verdict is ``otherwise``.  A null URL and one without
    ``://`` have an empty host and path.  The rule list is configuration: the
    driver sorts it and Spark ships the files to the executors.  The pages are
    read once, without a shuffle.
    """
    rules = list(rules)
    name = ship_rules(pages.sparkSession, rules)
    lengths = sorted({len(rule.path) for rule in rules})
    most = max((rule.host.count(".") + 1 for rule in rules), default=1)

    def judge(batches):
        stored = RuleFiles(SparkFiles.getRootDirectory(), name)
        for batch in batches:
            urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            asked = [probes(host, path, most, lengths) for host, path in urls]
            places = stored.find([text for texts in asked for text in texts])
            rule, verdict, at = [], [], 0
            for texts in asked:
                fits = [p for p in places[at : at + len(texts)] if p >= 0]
                at += len(texts)
                longest = max(fits, key=lambda p: len(stored.text(p)), default=None)
                rule.append(None if longest is None else stored.text(longest).decode())
                verdict.append(otherwise if longest is None else ("allow", "block")[int(stored.blocks[longest])])
            cells = [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(cells, ["page_id", "host", "path", "rule", "verdict"])

    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def ship_rules(spark: SparkSession, rules: list[Rule]) -> str:
    """Write the rule files on the driver and have Spark copy them to each executor."""
    name = f"rules-{uuid.uuid4().hex}"
    folder = Path(tempfile.mkdtemp(prefix="url-rules-"))
    for path in RuleFiles.write(rules, str(folder), name):
        spark.sparkContext.addFile(path)
    return name

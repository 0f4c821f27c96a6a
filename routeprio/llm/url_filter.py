"""URL rules in a sorted digest array that workers map into memory.

A list of rules is one file: the 64-bit xxHash of every rule in ascending order,
and the rules' own strings in the same order.  Workers on a machine share its
pages, so a list may be larger than a worker's memory.  URLs are looked up in
batches by binary search, and a found digest counts only if the stored string
is equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus

#: Rules of the crawl: a host with its subdomains, then the beginning of the path.
CRAWL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
               "com/fr/": "allow", "com/de/": "block"}


def build_digest_file(rules: Mapping[str, str]) -> bytes:
    """The file of ``rules`` (rule to verdict, ``allow`` or ``block``).

    Layout, little-endian: number of rules, bytes of all strings and number of
    different path lengths; those lengths; digests; string offsets (one more
    than rules); verdicts (1: allow), one byte each; strings.
    """
    rows = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict) for rule, verdict in rules.items())
    strings = b"".join(rule for _, rule, _ in rows)
    paths = sorted({len(rule) - rule.index("/") for rule in rules})
    return b"".join([
        np.array([len(rows), len(strings), len(paths), *paths], "<u8").tobytes(),
        np.array([digest for digest, _, _ in rows], "<u8").tobytes(),
        np.append(0, np.cumsum([len(rule) for _, rule, _ in rows])).astype("<u8").tobytes(),
        bytes(verdict == "allow" for _, _, verdict in rows), strings])


class DigestArray:
    """Looks rules up in a mapped file."""

    def __init__(self, data: np.ndarray) -> None:
        count, size, paths = (int(number) for number in data[:24].view("<u8"))
        ends = np.cumsum([24, 8 * paths, 8 * count, 8 * (count + 1), count, size]).tolist()
        parts = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        self.path_lengths = parts[0].view("<u8").tolist()
        self._digests, self._offsets = parts[1].view("<u8"), parts[2].view("<u8")
        self._allow, self._strings = parts[3], parts[4]
        self._longest = int(np.diff(self._offsets).max(initial=0))

    def find(self, candidates: list[str]) -> np.ndarray:
        """The number of the rule equal to each candidate, or -1."""
        found = np.full(len(candidates), -1)
        if not len(self._digests) or not candidates:
            return found
        digests = np.array([xxhash.xxh64_intdigest(candidate) for candidate in candidates], np.uint64)
        places = np.searchsorted(self._digests, digests)
        for row in np.flatnonzero(self._digests[np.minimum(places, len(self._digests) - 1)] == digests).tolist():
            place = int(places[row])
            while place < len(self._digests) and self._digests[place] == digests[row]:
                if self.rule(place) == candidates[row]:
                    found[row] = place
                    break
                place += 1
        return found

    def rule(self, number: int) -> str:
        return self._strings[int(self._offsets[number]):int(self._offsets[number + 1])].tobytes().decode()

    def verdict(self, number: int) -> str:
        return "allow" if self._allow[number] else "block"

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest rule that fits each URL, and its verdict; null where none fits."""
        candidates, rows = [], []
        for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            begins = [path[:length] for length in self.path_lengths if length <= len(path)]
            if len(host) > self._longest:  # no rule is as long, so only its last domains can fit
                host = host[-self._longest - 1:].partition(".")[2]
            while begins and host:
                candidates += [host + begin for begin in begins]
                rows += [row] * len(begins)
                host = host.partition(".")[2]
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        found = self.find(candidates)
        for at in np.flatnonzero(found >= 0).tolist():
            row = rows[at]
            if rules[row] is None or len(candidates[at]) > len(rules[row]):
                rules[row], verdicts[row] = candidates[at], self.verdict(int(found[at]))
        return rules, verdicts


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def share_rules(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Writes the rules' file to the shared folder and has every executor fetch it; returns its name."""
    name = f"rules-{uuid.uuid4().hex}.bin"
    path = f"{corpus.shared_folder(spark)}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(build_digest_file(rules)))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: Mapping[str, str], unlisted: str = "allow") -> DataFrame:
    """Judges ``pages`` (page_id, url) by the longest rule that fits: page_id, host, path, rule, verdict.

    A rule ``host/begin`` fits URLs of the host and its subdomains whose path
    begins with ``/begin``.  Where none fits, ``rule`` is null and the verdict
    is ``unlisted``.  A null URL, or one without ``://``, has an empty host and path.
    """
    name = share_rules(pages.sparkSession, rules)
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract("rest", r"(?s)\A[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = (pages.select(F.col("page_id").cast("long"), F.coalesce(rest, F.lit("")).alias("rest"))
             .select("page_id", host.alias("host"), F.regexp_extract("rest", r"(?s)\A[^/?#]*([^?#]*)", 1).alias("path")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, verdicts = _mapped(name).judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()),
                 pa.array([verdict or unlisted for verdict in verdicts], pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return parts.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages, judged by the crawl's rules."""
    return judge_urls(corpus.read(spark, base_dir, "pages", "page_id", "url"), CRAWL_RULES)

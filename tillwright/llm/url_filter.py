"""URL filtering with allow and block rules that may be far larger than a worker's memory.

Spark sorts the rules by the XXH64 of host and path. The sorted digests and the full keys are stored as flat files,
which each executor fetches once and its workers share through memory mapping. Each batch of URLs is looked up with a
vectorised binary search, and every digest match is verified against the stored key to rule out hash collisions.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import (
    unflatten_bytes,
    slice_by_weight,
    flatten_bytes,
    ragged_indices,
)
from tillwright.llm.frames import checkpoint_and_release_shuffle
from tillwright.storage import list_child_names, exists, mark, new_file

VERDICTS = ("allow", "block")

# Every executor keeps a copy of the index on local disk. This limit allows for over 100 million rules.
MAX_INDEX_BYTES = 8 << 30

# The NumPy dtype of each index file. The first three and `ends` hold one value per sorted entry.
# There is an entry for each rule and for each host that has rules.
_INDEX_FILE_DTYPES = {
    "digests": "<i8",
    # Index into VERDICTS, or -1 for a host that has only rules with paths.
    "verdicts": "i1",
    # For a host, the length of the longest path among its rules.
    "reaches": "<i4",
    "ends": "<i8",
    "keys": "u1",
    # The maximum host length, followed by the distinct path lengths in ascending order.
    "lengths": "<i8",
}
_INDEX_ENTRY_BYTES = 21
_HASH_SEED = 42
_PROBE_BATCH_SIZE = 1 << 16


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _entries(rules: DataFrame) -> DataFrame:
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    normalised_rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.regexp_replace(path, "^(?=[^/])", "/").alias("path"),
        (F.array_position(F.lit(list(VERDICTS)), F.lower("verdict")) - 1).alias(
            "verdict"
        ),
    ).filter("host RLIKE '^[^/]+$' AND verdict >= 0")
    rule_and_host_entries = normalised_rules.select(
        "*", F.expr("stack(2, host || path, verdict, host, -1L) AS (key, says)")
    )
    return rule_and_host_entries.groupBy("key").agg(
        F.max("says").cast("byte").alias("verdicts"),
        F.max(F.length("path")).alias("reaches"),
        F.max(F.length("host")).alias("host_length"),
    )


def _pack_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, offsets = flatten_bytes(batch["key"])
        arrays = {name: batch[name].to_numpy() for name in batch.schema.names[:3]} | {
            "ends": offsets[1:],
            "keys": keys,
        }
        yield pa.record_batch(
            {
                name: [values.astype(_INDEX_FILE_DTYPES[name]).tobytes()]
                for name, values in arrays.items()
            }
        )


def build_rule_index(rules: DataFrame, index_path: str) -> None:
    """Write rows of `host`, `path` and `verdict` as an index to a new directory that all executors can access.

    A null or empty path matches every URL of the host; other paths get a leading slash if it is missing. Rows without
    a plain host or without one of the `VERDICTS` are ignored. If a rule has both verdicts, "block" takes precedence.
    """
    spark = rules.sparkSession
    if exists(spark, index_path):
        raise FileExistsError(
            f"{index_path} exists already. Executors may have mapped it, so it is not replaced."
        )
    entries = checkpoint_and_release_shuffle(_entries(rules))
    index_bytes, max_host_length, path_lengths = entries.agg(
        F.sum(F.octet_length("key") + _INDEX_ENTRY_BYTES),
        F.max("host_length"),
        F.collect_set("reaches"),
    ).first()
    if (index_bytes or 0) > MAX_INDEX_BYTES:
        raise ValueError(
            f"The index would take {index_bytes} bytes on every executor. The limit is {MAX_INDEX_BYTES}."
        )
    sorted_entries = entries.select(
        F.xxhash64("key").alias("digests"), "verdicts", "reaches", "key"
    ).orderBy("digests")
    packed_blocks = sorted_entries.mapInArrow(
        _pack_index_batches,
        ", ".join(f"{name} binary" for name in list(_INDEX_FILE_DTYPES)[:-1]),
    )
    index_id, key_bytes_written = uuid.uuid4().hex, 0
    with ExitStack() as stack:
        writers = {
            name: stack.enter_context(
                new_file(spark, f"{index_path}/{index_id}.{name}")
            )
            for name in _INDEX_FILE_DTYPES
        }
        writers["lengths"](
            np.array(
                [max_host_length or 0, *sorted({*path_lengths} - {0})],
                _INDEX_FILE_DTYPES["lengths"],
            ).tobytes()
        )
        writers["ends"](bytes(8))
        # The packed blocks only need to be concatenated, so the driver holds one partition in memory at a time.
        for block in packed_blocks.toLocalIterator():
            end_offsets = (
                np.frombuffer(block.ends, _INDEX_FILE_DTYPES["ends"])
                + key_bytes_written
            ).tobytes()
            for name, content in (block.asDict() | {"ends": end_offsets}).items():
                writers[name](content)
            key_bytes_written += len(block["keys"])
    mark(spark, f"{index_path}/{index_id}.complete")


class DigestArray:
    """A lookup table of sorted digests and their corresponding full keys."""

    def __init__(self, digests: np.ndarray, keys: pa.Array) -> None:
        self.digests, self.keys = digests, keys

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Return each key's entry index, or -1 if absent. On a hash collision, all entries with that digest are checked."""
        digests = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(_HASH_SEED)), np.uint64, len(keys)
        ).view(np.int64)
        lookup_keys = pa.array(keys, self.keys.type)
        result = np.full(len(keys), -1)
        # Probe in ascending order so that each page of the file is read only once.
        probes = np.argsort(digests)
        entries = np.searchsorted(self.digests, digests[probes])
        while len(probes):
            in_bounds = entries < len(self.digests)
            probes = probes[in_bounds]
            entries = entries[in_bounds]
            digest_matches = self.digests[entries] == digests[probes]
            probes = probes[digest_matches]
            entries = entries[digest_matches]
            key_matches = pc.equal(
                self.keys.take(entries), lookup_keys.take(probes)
            ).to_numpy(zero_copy_only=False)
            result[probes[key_matches]] = entries[key_matches]
            probes = probes[~key_matches]
            entries = entries[~key_matches] + 1
        return result


def _domain_suffixes(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than `max_length`."""
    labels = host[-max_length - 1 :].split(".")
    return [
        ".".join(labels[start:]) for start in range(len(host) > max_length, len(labels))
    ]


def _match_best_rules(
    index_id: str, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    index_arrays = {
        name: np.frombuffer(
            pa.memory_map(SparkFiles.get(f"{index_id}.{name}")).read_buffer(), dtype
        )
        for name, dtype in _INDEX_FILE_DTYPES.items()
    }
    index = DigestArray(
        index_arrays["digests"],
        unflatten_bytes(index_arrays["keys"], index_arrays["ends"]),
    )
    max_host_length = int(index_arrays["lengths"][0])
    rule_path_lengths = np.append(0, index_arrays["lengths"][1:])
    for hosts, paths in batches:
        url_path_lengths, paths = pc.utf8_length(paths).to_numpy(), paths.to_pylist()
        domains_by_url = [
            _domain_suffixes(host, max_host_length) for host in hosts.to_pylist()
        ]
        url_indices, _ = ragged_indices(
            np.array([len(domains) for domains in domains_by_url])
        )
        domains = [domain for suffixes in domains_by_url for domain in suffixes]
        host_entries = index.find([domain.encode() for domain in domains])
        # Probe path prefixes only for hosts that have rules, and only at lengths that occur in the rules.
        matched_domains = np.flatnonzero(host_entries >= 0)
        max_prefix_lengths = np.minimum(
            index_arrays["reaches"][host_entries[matched_domains]],
            url_path_lengths[url_indices[matched_domains]],
        )
        probe_counts = np.searchsorted(rule_path_lengths, max_prefix_lengths, "right")
        best_matches = [("", None)] * len(paths)
        for chunk in slice_by_weight(probe_counts, _PROBE_BATCH_SIZE):
            match_indices, length_indices = ragged_indices(probe_counts[chunk])
            probed_domains = matched_domains[chunk][match_indices]
            keys = [
                domains[domain_idx] + paths[url_idx][:end]
                for domain_idx, url_idx, end in zip(
                    probed_domains,
                    url_indices[probed_domains],
                    rule_path_lengths[length_indices],
                )
            ]
            rule_entries = index.find([key.encode() for key in keys])
            for probe in np.flatnonzero(rule_entries >= 0):
                url_idx, verdict = (
                    url_indices[probed_domains[probe]],
                    index_arrays["verdicts"][rule_entries[probe]],
                )
                if verdict >= 0 and len(keys[probe]) > len(best_matches[url_idx][0]):
                    best_matches[url_idx] = (keys[probe], VERDICTS[verdict])
        yield pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )


def with_url_verdict(
    pages: DataFrame, index_path: str, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Add `url_verdict`, a struct of the `host` and `path` of `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the path from
    there to `?` or `#`. With `bare_hosts`, userinfo, port and trailing dot are stripped from the host. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, with ties broken by the
    longer host. If no rule matches, `rule` is null and the verdict is `default`. A URL that is null or lacks `://` has
    an empty host and path. Rows are evaluated independently, including duplicates, without a shuffle.
    """
    spark = pages.sparkSession
    index_ids = [
        name.removesuffix(".complete")
        for name in list_child_names(spark, index_path)
        if name.endswith(".complete")
    ]
    if not index_ids:
        raise FileNotFoundError(f"{index_path} holds no complete index of rules.")
    for name in _INDEX_FILE_DTYPES:
        spark.sparkContext.addFile(f"{index_path}/{index_ids[0]}.{name}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = _lower_ascii(
        F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*+)?\z", "") if bare_hosts else host
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _match_best_rules(index_ids[0], batches)

    best_match = match_rules_udf(host, path)
    rule = F.nullif(best_match.rule, F.lit(""))
    verdict = F.coalesce(best_match.verdict, F.lit(default))
    return pages.withColumn(
        "url_verdict",
        F.struct(
            host.alias("host"),
            path.alias("path"),
            rule.alias("rule"),
            verdict.alias("verdict"),
        ),
    )

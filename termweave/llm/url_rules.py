"""URL filtering: the longest matching host and path rule decides each address.

A host written label by label from the right, followed by the path, puts every
address below a rule into one interval of the sort order.  Addresses and rules
are therefore range-partitioned and sorted together, and one sweep over each
partition keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.common import ascii_lower, batches, partitions, tuples

SPLITTER_CHARS = 200
SAMPLES_PER_PARTITION = 20

_EVENT = pa.schema(
    [("part", pa.int32()), ("key", pa.string()), ("order", pa.int32()), ("host", pa.string()),
     ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]
)
_FOUND = pa.schema(
    [("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def interval_key(host: str, path: str) -> str:
    """``a.example.org`` and ``/x`` give ``org.example.a//x``.

    A host holds no slash, so the first one ends it, and the keys that start
    with a rule's key are exactly those of its host whose path starts alike.
    """
    return ".".join(reversed(host.split("."))) + "/" + path


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the path starts with the rule's.  The longest rule
    (host and path together) wins; of equally long ones the last in text order,
    then ``block`` over ``allow``.  Where none fits, ``rule`` is null and the
    verdict is ``default``.

    Null addresses and those without ``://`` have an empty host and path.  Rules
    with a null part are ignored.  Repeated rows stay.  Columns of ``pages``
    that have the name of an added one are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    rules = rules.where("host is not null and path is not null and verdict is not null")
    parsed = pages.drop(*[c for c in added if c != url_col]).withColumns(
        {"_host": url_host(F.col(url_col)), "_path": url_path(F.col(url_col))}
    )
    parsed = parsed.withColumns(
        {"_host": F.coalesce("_host", F.lit("")), "_path": F.coalesce("_path", F.lit(""))}
    )
    found = _sweep(parsed.select(F.col("_host").alias("host"), F.col("_path").alias("path")).distinct(), rules)
    found = found.toDF("_h", "_p", "_rule", "_verdict")
    joined = parsed.join(found, (F.col("_host") == F.col("_h")) & (F.col("_path") == F.col("_p")), "left")
    if url_col in added:
        joined = joined.drop(url_col)
    return joined.withColumns(
        {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"),
         "verdict": F.coalesce("_verdict", F.lit(default))}
    ).drop("_host", "_path", "_h", "_p", "_rule", "_verdict")


def _sweep(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each address that has one."""
    deepest = rules.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    count = partitions(addresses)
    keys = addresses.mapInArrow(lambda b: _address_events(b, deepest, []), _ddl(_EVENT))
    # A fixed number of short keys per partition, whatever the table's size.
    sample = (
        keys.select(F.substring("key", 1, SPLITTER_CHARS).alias("key"))
        .orderBy(F.xxhash64("key"))
        .limit(SAMPLES_PER_PARTITION * count)
    )
    drawn = sorted(r["key"] for r in sample.collect())
    splitters = sorted({drawn[i * len(drawn) // count] for i in range(1, count)}) if drawn else []
    events = addresses.mapInArrow(lambda b: _address_events(b, deepest, splitters), _ddl(_EVENT)).union(
        rules.select("host", "path", "verdict").mapInArrow(lambda b: _rule_events(b, splitters), _ddl(_EVENT))
    )
    matches = (
        events.repartitionByRange(count, "part")
        .sortWithinPartitions("part", "key", "order", "verdict")
        .mapInArrow(_open_rules, _ddl(_FOUND))
    )
    best = F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")
    return matches.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"`{f.name}` {kinds[f.type]}" for f in schema)


def _address_events(source: Iterable[pa.RecordBatch], deepest: int, splitters: list[str]) -> Iterator[pa.RecordBatch]:
    """One key for each ending of the host that a rule's host may equal."""

    def rows() -> Iterator[tuple]:
        for batch in source:
            for host, path in tuples(batch):
                labels = host.split(".")
                for n in range(1, min(deepest, len(labels)) + 1):
                    key = interval_key(".".join(labels[-n:]), path)
                    yield bisect_right(splitters, key), key, 1, host, path, None, None

    return batches(rows(), _EVENT)


def _rule_events(source: Iterable[pa.RecordBatch], splitters: list[str]) -> Iterator[pa.RecordBatch]:
    """Each rule, once for every partition that its interval reaches into."""

    def rows() -> Iterator[tuple]:
        for batch in source:
            for host, path, verdict in tuples(batch):
                key = interval_key(host.lower(), path)
                part = bisect_right(splitters, key)
                yield part, key, 0, None, None, host + path, verdict
                while part < len(splitters) and splitters[part].startswith(key):
                    part += 1
                    yield part, key, 0, None, None, host + path, verdict

    return batches(rows(), _EVENT)


def _open_rules(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep the sorted keys; the top of the stack is the deepest open rule."""

    def rows() -> Iterator[tuple]:
        open_rules: list[tuple[str, str, str]] = []
        current = None
        for batch in source:
            for part, key, order, host, path, rule, verdict in tuples(batch):
                if part != current:
                    current, open_rules = part, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if order == 0:
                    open_rules.append((key, rule, verdict))
                elif open_rules:
                    yield host, path, *open_rules[-1][1:]

    return batches(rows(), _FOUND)

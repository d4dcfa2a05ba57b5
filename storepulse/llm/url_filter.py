"""Verdicts on web addresses by lists of wildcard rules, all tried at once.

The rules are packed into the bits of a few machine words: bit i says that the part of
some rule up to its element i fits what was read of the address. One shift and two masks
move all rules on by a character, so an address costs the same whether there are few
rules or, within a word, sixty-four elements of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storepulse.llm.texts import lower_ascii

#: Characters of addresses that are held at once, 4 bytes each.
BLOCK_CHARACTERS = 4_000_000
SLASH = ord("/")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, on paths that start with `path`.

    In both, `*` stands for any characters but `/`, and `?` for one of them.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"),
)


class WildcardAutomaton:
    """All rules as one Shift-And automaton over addresses of the form `.host/path`.

    `starts` has the bits before which a rule begins, `accepts[c]` those whose element
    takes the character c, and `stays[c]` those that may take any number of it.
    """

    def __init__(self, rules: Sequence[UrlRule]):
        # A rule begins with any subdomains, and what follows its path doesn't matter.
        patterns = [f"*.{rule.name}" for rule in rules]
        letters = sorted(set("".join(patterns)) - {"*", "?", "/"})
        self.alphabet = np.array([SLASH, *map(ord, letters)], dtype=np.uint32)
        self.alphabet.sort()
        other = len(self.alphabet)  # the class of all characters that no rule names
        self.slash = int(np.searchsorted(self.alphabet, SLASH))
        not_slash = np.arange(other + 1) != self.slash

        words = max(1, -(-sum(len(pattern.replace("*", "")) for pattern in patterns) // 64))
        self.starts = np.zeros(words, dtype=np.uint64)
        self.accepts = np.zeros((other + 1, words), dtype=np.uint64)
        self.stays = np.zeros((other + 1, words), dtype=np.uint64)
        self.finals: list[tuple[int, np.uint64]] = []
        at = 0
        for pattern in patterns:
            first, before = at, None
            for c in pattern:
                if c == "*":
                    if before is not None:
                        word, bit = divmod(before, 64)
                        self.stays[not_slash, word] |= np.uint64(1 << bit)
                    continue
                word, bit = divmod(at, 64)
                taken = not_slash if c == "?" else np.searchsorted(self.alphabet, ord(c))
                self.accepts[taken, word] |= np.uint64(1 << bit)
                before, at = at, at + 1
            word, bit = divmod(first, 64)
            self.starts[word] |= np.uint64(1 << bit)
            word, bit = divmod(at - 1, 64)
            self.finals.append((word, np.uint64(1 << bit)))

    def classes(self, characters: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.alphabet, characters)
        at[at == len(self.alphabet)] = 0
        return np.where(self.alphabet[at] == characters, at, len(self.alphabet))

    def fits(self, addresses: list[str]) -> np.ndarray:
        """For each address and rule whether the rule fits."""
        lengths = np.fromiter(map(len, addresses), np.int64, len(addresses))
        characters = self.classes(np.frombuffer("".join(addresses).encode("utf-32-le", "surrogatepass"), dtype="<u4"))
        begins = np.cumsum(lengths) - lengths
        # The longest first, so that those which go on are always the first ones.
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        state = np.zeros((len(order), len(self.starts)), dtype=np.uint64)
        reached = np.zeros_like(state)
        in_host = np.ones(len(order), dtype=bool)
        live = len(order)
        for step in range(int(lengths.max(initial=0))):
            while lengths[live - 1] <= step:
                live -= 1
            read = characters[begins[:live] + step]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            # The last bit of a rule must not move on into the next rule.
            moved = (moved & ~self.starts) | np.where(in_host[:live, None], self.starts, np.uint64(0))
            state[:live] = (moved & self.accepts[read]) | (now & self.stays[read])
            reached[:live] |= state[:live]
            in_host[:live] &= read != self.slash
        found = np.empty((len(order), len(self.finals)), dtype=bool)
        for rule, (word, bit) in enumerate(self.finals):
            found[order, rule] = reached[:, word] & bit != 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case,
    and the path up to `?` or `#`. Both are empty for NULL and where there is no `://`."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Each row's id, host, path, the longest rule that fits and its verdict.

    Of rules of equal length the first one counts; where none fits, the rule is NULL and
    the verdict is `default`. A NULL url, or one without a host, fits no rule. Other columns
    are left out, repeated rows are judged each, and no rows give none.
    """
    host, path = host_and_path(F.col(url_column))
    split = pages.select(id_column, host.alias("host"), path.alias("path"))
    automaton = WildcardAutomaton(rules)
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    names = pa.array([*(rules[i].name for i in ranked), None], pa.string())
    verdicts = pa.array([*(rules[i].verdict for i in ranked), default], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            addresses = pc.binary_join_element_wise(pa.scalar("."), batch.column("host"), batch.column("path"), "")
            ends = np.cumsum(pc.utf8_length(addresses).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_CHARACTERS)) + 1).tolist(), len(ends)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                fits = automaton.fits(addresses.slice(start, end - start).to_pylist())[:, ranked]
                best = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if len(ranked) else np.zeros(end - start, int))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(best), verdicts.take(best)], [id_column, "host", "path", "rule", "verdict"])

    judged = StructType([*split.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])
    return split.mapInArrow(judge, judged)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep by their addresses."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))

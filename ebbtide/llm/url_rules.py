"""URL rules as globs, all matched at once by a bit-parallel automaton.

A glob describes a whole canonical URL: a dot, the lower-case host and the
path.  `*` stands for any characters but a slash, `**` for any characters at
all.  The states of all globs are packed into the bits of a few 64-bit words
(Shift-And); one step reads one byte of every URL and moves all states.

A null URL, or one without `://`, has an empty host and path.  Repeated rows
are judged each on their own; output columns replace input columns of the same
names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and all paths that begin alike."""

    host: str
    path: str
    verdict: str

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """The masks of many globs, one bit for each state."""

    def __init__(self, globs: list[str]) -> None:
        steps, loops, self.accepting = [], [], []
        for glob in globs:
            # Every glob has a start state, which no byte leads to.
            steps.append(None)
            loops.append("")
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL):
                if part.startswith(b"*"):
                    loops[-1] = max(loops[-1], part.decode())
                else:
                    steps.append(part[0])
                    loops.append("")
            self.accepting.append(len(steps) - 1)
        words = -(-len(steps) // 64)
        self.enters = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        for state, (byte, loop) in enumerate(zip(steps, loops, strict=True)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is None:
                self.start[word] |= bit
            else:
                self.enters[byte, word] |= bit
            if loop:
                self.stays[:, word] |= bit
            if loop == "*":
                self.stays[ord("/"), word] &= ~bit

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """For each URL and glob, whether the glob describes the whole URL."""
        lengths = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-lengths, kind="stable")
        starts, left = (np.cumsum(lengths) - lengths)[order], -lengths[order]
        flat = np.frombuffer(b"".join(urls), np.uint8)
        states = np.repeat(self.start[None], len(urls), 0)
        for step in range(int(lengths.max(initial=0))):
            # URLs are in order of length; those that have ended keep their states.
            active = np.searchsorted(left, -step)
            byte = flat[starts[:active] + step]
            now = states[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = moved & self.enters[byte] | now & self.stays[byte]
        found = np.zeros((len(urls), len(self.accepting)), bool)
        for glob, state in enumerate(self.accepting):
            found[order, glob] = states[:, state // 64] >> np.uint64(state % 64) & np.uint64(1)
        return found


def judge_urls(
    df: DataFrame, rules: list[UrlRule], blocked: list[str], url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each row.

    The longest rule that fits decides, and the first of equally long ones.
    Where none fits, `rule` is null and the URL is blocked if one of the globs
    in `blocked` describes it, else allowed.
    """
    outputs = ["host", "path", "rule", "verdict"]
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    authority = F.regexp_extract(after, r"^[^/?#]*", 0)
    host = F.translate(authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.substring(after, F.length(authority) + 1, F.length(after)),
                            r"^[^?#]*", 0)
    named = df.drop("rule", "verdict").withColumns({"host": host, "path": path})
    schema = T.StructType([
        *(f for f in named.schema.fields if f.name not in outputs),
        *(T.StructField(name, T.StringType(), name == "rule") for name in outputs),
    ])
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    # The last choices stand for the globs and for no match at all.
    names = np.array([r.name for r in ranked] + [None] * (len(blocked) + 1), object)
    verdicts = np.array(
        [r.verdict for r in ranked] + ["block"] * len(blocked) + ["allow"], object
    )

    def judge(batches):
        automaton = GlobAutomaton([r.glob for r in ranked] + blocked)
        for batch in batches:
            hosts, paths = (batch.column(c).cast(pa.binary()).to_pylist() for c in outputs[:2])
            found = automaton.matches([b"." + h + p for h, p in zip(hosts, paths, strict=True)])
            first = np.hstack([found, np.ones((len(found), 1), bool)]).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in schema.fields[:-2]),
                 pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())],
                names=schema.names,
            )

    return named.mapInArrow(judge, schema)

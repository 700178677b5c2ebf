"""Find secrets in texts: all rules run as one deterministic automaton over the bytes.

The rules' regular expressions are turned into sets of positions, the sets that a text can reach at once become the states of
one automaton, and states that nothing tells apart are merged. Each byte of a text is then one lookup,
however many rules there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import add_values


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Its pattern ends in a run; finds that match at fewer than ``least`` places of it are dropped."""

    kind: str
    pattern: str
    least: int = 1


#: The base rules, as passwords and keys are written in configuration, access key ids, and long hexadecimal numbers.
BASE = (Rule("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8),
        Rule("access", "AKIA[A-Z0-9]+", 12),
        Rule("hex", "[0-9a-f]{8,}", 32 - 7))
#: Further rules: tokens of code hosts and of chat services, and private keys.
MORE = (Rule("host_token", "gh[pousr]_[A-Za-z0-9]+", 36),
        Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 10),
        Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-+", 5))
#: The later bytes of UTF-8 characters.
FOLLOWING = bytes(range(0x80, 0xC0))


BEGIN = -1


@dataclass
class Positions:
    """The places of a pattern that take a byte: which bytes, what may follow each, and where a match may end.

    What follows BEGIN is where a match may begin.
    """

    takes: list[frozenset[int]]
    follow: dict[int, set[int]]
    last: set[int]

    def reverse(self) -> "Positions":
        """The positions of the pattern read from its end."""
        back: dict[int, set[int]] = {p: set() for p in self.follow}
        for p, after in self.follow.items():
            for q in after if p != BEGIN else ():
                back[q].add(p)
        return Positions(self.takes, back | {BEGIN: self.last}, self.follow[BEGIN])


def positions(pattern: str) -> Positions:
    """The positions of a regular expression; it may hold characters, classes, groups, alternatives and repeats."""
    out = Positions([], {}, set())

    def place(allowed) -> tuple[set[int], set[int], bool]:
        p = len(out.takes)
        out.takes.append(frozenset(allowed))
        out.follow[p] = set()
        return {p}, {p}, False

    def chain(parts) -> tuple[set[int], set[int], bool]:
        first, last, empty = set(), set(), True
        for f, l, e in parts:
            for p in last:
                out.follow[p] |= f
            first |= f if empty else set()
            last = l | (last if e else set())
            empty &= e
        return first, last, empty

    def walk(items) -> tuple[set[int], set[int], bool]:
        return chain(one(str(op), value) for op, value in items)

    def one(op: str, value):
        if op == "LITERAL":
            return place([value])
        if op == "IN":
            some = {b for o, v in value for b in ([v] if str(o) == "LITERAL" else range(v[0], v[1] + 1) if str(o) == "RANGE" else ())}
            return place(set(range(256)) - some if str(value[0][0]) == "NEGATE" else some)
        if op == "SUBPATTERN":
            return walk(value[-1])
        if op == "BRANCH":
            branches = [walk(b) for b in value[1]]
            return set().union(*(f for f, _, _ in branches)), set().union(*(l for _, l, _ in branches)), any(e for _, _, e in branches)
        if op == "MAX_REPEAT":
            least, most, item = value
            endless = most is re._parser.MAXREPEAT

            def copies():
                for k in range(max(1, least) if endless else most):
                    first, last, empty = walk(item)
                    if endless and k == max(1, least) - 1:
                        for p in last:
                            out.follow[p] |= first
                    yield first, last, empty or k >= least

            return chain(copies())
        raise ValueError(f"{op} isn't supported in {pattern!r}")

    out.follow[BEGIN], out.last, empty = walk(re._parser.parse(pattern))
    if empty or any(out.follow[p] - out.last for p in out.last) or out.follow[BEGIN] & out.last:
        raise ValueError(f"{pattern!r} must end in a run of characters, after at least one other")
    return out


@dataclass
class Automaton:
    """``step[state | byte]`` is the next state; states are multiples of 256, the first is 0.

    From ``hot`` on something matches up to here: ``matching[state >> 8]`` says which rules. Nothing follows ``dead``.
    """

    step: list[int]
    hot: int
    matching: list[tuple[int, ...]]
    dead: int


def combine(rules: list[Positions], anywhere: bool = True) -> Automaton:
    """One automaton for all rules, with the fewest states; matches may begin ``anywhere`` or only at the first byte.

    A state holds for each rule how far the matches begun so far can be, the earliest first. Once one is complete, those
    begun later are dropped and none begins until it ends: matches of one rule never overlap, and the leftmost wins.
    """
    begin = frozenset([BEGIN])

    @cache
    def after(r: int, begun: tuple[frozenset[int], ...], byte: int) -> tuple[frozenset[int], ...]:
        rule, new, seen = rules[r], [], set()
        for here in (*begun, begin) if anywhere else begun:
            if begun and new and begun[0] & rule.last:
                break
            reach = frozenset(p for q in here for p in rule.follow[q] if byte in rule.takes[p]) - seen
            seen |= reach
            if reach:
                new.append(reach)
                if reach & rule.last:
                    break
        return tuple(new)

    # Bytes that no position tells apart go the same way.
    sets = {takes for rule in rules for takes in rule.takes}
    alike: dict[tuple[bool, ...], list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in takes for takes in sets), []).append(byte)
    kinds = list(alike.values())

    states = [tuple(() if anywhere else (begin,) for _ in rules)]
    number, arcs = {states[0]: 0}, []
    for state in states:
        arcs.append([])
        for kind in kinds:
            new = tuple(after(r, begun, kind[0]) for r, begun in enumerate(state))
            if new not in number:
                number[new] = len(states)
                states.append(new)
            arcs[-1].append(number[new])

    # States are told apart by what matches there, then by the groups that they lead to, until no group splits.
    matching = [tuple(r for r, (rule, begun) in enumerate(zip(rules, state)) if begun and begun[0] & rule.last) for state in states]
    signs: list = matching
    groups = 0
    while len(set(signs)) > groups:
        names = {s: k for k, s in enumerate(dict.fromkeys(signs))}
        group, groups = [names[s] for s in signs], len(names)
        signs = [(g, *(group[a] for a in arc)) for g, arc in zip(group, arcs)]
    one = {g: k for k, g in reversed(list(enumerate(group)))}
    order = sorted(one, key=lambda g: (matching[one[g]] != (), g))
    place = {g: 256 * k for k, g in enumerate(order)}
    step = [0] * (256 * len(order))
    for g in order:
        for kind, a in zip(kinds, arcs[one[g]]):
            for byte in kind:
                step[place[g] | byte] = place[group[a]]
    return Automaton(step, 256 * sum(matching[one[g]] == () for g in order), [matching[one[g]] for g in order],
                     -1 if anywhere else place[group[number[tuple(() for _ in rules)]]])


@cache
def scanner(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    """The automaton that finds where matches end, and for each rule the one that goes back to where they begin."""
    every = [positions(rule.pattern) for rule in rules]
    return combine(every), [combine([p.reverse()], anywhere=False) for p in every]


def find(text: bytes, rules: tuple[Rule, ...], scan: Automaton, back: list[Automaton]) -> list[tuple[int, int, int]]:
    """Begin, end and rule of every secret in one text, in that order."""
    step, hot, matching = scan.step, scan.hot, scan.matching
    found, since, ended = [], {}, [0] * len(rules)

    def end(rule: int, at: int) -> None:
        begin, state, way = at, 0, back[rule]
        for k in range(at - 1, ended[rule] - 1, -1):
            state = way.step[state | text[k]]
            if state >= way.hot:
                begin = k
            elif state == way.dead:
                break
        ended[rule] = at
        if at - since.pop(rule) >= rules[rule].least:
            found.append((begin, at, rule))

    state, each = 0, enumerate(text)
    for at, byte in each:
        state = step[state | byte]
        if state >= hot:
            now = matching[state >> 8]
            since = dict.fromkeys(now, at)
            for at, byte in each:  # goes on where the outer loop stopped
                state = step[state | byte]
                if matching[state >> 8] != now:
                    now = matching[state >> 8]
                    for rule in since.keys() - now:
                        end(rule, at)
                    since = dict.fromkeys(now, at) | since
                    if not since:
                        break
    for rule in list(since):
        end(rule, len(text))
    return sorted(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ``spans`` of every row: kind, start and end of each secret in its whole text, by start, then as ``rules`` are listed.

    Places count code points, ends are exclusive. Finds of one rule don't overlap, those of different rules may.
    A null text has no secrets; repeated rows and rows without a key are searched like any other.
    """
    scan, back = scanner(rules)

    def spans(text: bytes | None) -> list[tuple[str, int, int]]:
        found = find(text, rules, scan, back) if text else []
        place, at, before = {}, 0, 0
        for k in sorted({k for begin, end, _ in found for k in (begin, end)}):
            at, before = at + len(text[before:k].translate(None, FOLLOWING)), k
            place[k] = at
        return [{"kind": rules[rule].kind, "start": place[begin], "end": place[end]} for begin, end, rule in found]

    def work(texts: pa.Array):
        return [[spans(t) for t in texts.to_pylist()]]

    rows = docs.select(key, F.col(text).cast("binary").alias("__text"))
    return add_values(rows, [key], "__text", "spans array<struct<kind:string,start:bigint,end:bigint>>", lambda: work)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: how many of the base kinds, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = found.withColumn("base", F.filter("spans", lambda x: x["kind"].isin([r.kind for r in BASE])))
    of_kind = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    many = [of_kind(r.kind).alias(f"n_{r.kind}") for r in BASE]
    return base.select("doc_id", *many, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))

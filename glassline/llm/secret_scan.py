"""Find credentials in texts with one deterministic automaton for all rules.

The rules' expressions are compiled, by subset construction and minimisation, into a table
of transitions between states. It runs backwards over the bytes of a text, once for all
rules, and tells where each rule has a match that starts. From the leftmost start a rule's
own automaton then runs forwards to the longest match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from glassline.llm.tables import add_columns, utf8


@dataclass(frozen=True)
class Rule:
    """A credential: ``lead``, then ``value`` of at least ``least`` bytes.

    Shorter matches are dropped without another try at the same place.
    """
    kind: str
    lead: str
    value: str
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
]
MORE_RULES = [
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----", 16),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 10),
]


def parse(pattern: str) -> tuple:
    """The tree of an expression over single bytes.

    Knows literals, ``\\xHH`` and other escapes, classes, groups, ``(?i:...)``, ``|`` and the
    repeats ``? * + {m,} {m,n}``. Nodes are ("set", bytes), ("all", nodes), ("any", nodes)
    and ("repeat", node, least, most or None).
    """
    at = 0

    def symbol() -> int:
        nonlocal at
        char = pattern[at]
        at += 1
        if char == "\\":
            char = pattern[at]
            at += 1
            if char == "x":
                at += 2
                return int(pattern[at - 2:at], 16)
        return ord(char)

    def one(fold: bool) -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            if pattern.startswith("?i:", at):
                at, fold = at + 3, True
            node = choice(fold)
            at += 1
            return node
        if pattern[at] == "[":
            at += 1
            found: set[int] = set()
            while pattern[at] != "]":
                low = high = symbol()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    high = symbol()
                found.update(range(low, high + 1))
            at += 1
        else:
            found = {symbol()}
        if fold:
            found |= {ord(f(chr(x))) for x in found for f in (str.lower, str.upper)}
        return "set", frozenset(found)

    def row(fold: bool) -> tuple:
        nonlocal at
        nodes = []
        while at < len(pattern) and pattern[at] not in "|)":
            node = one(fold)
            if at < len(pattern) and pattern[at] in "?*+{":
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[pattern[at]]
                if pattern[at] == "{":
                    end = pattern.index("}", at)
                    low, _, high = pattern[at + 1:end].partition(",")
                    least, most = int(low), int(high) if high else None
                    at = end
                at += 1
                node = ("repeat", node, least, most)
            nodes.append(node)
        return "all", nodes

    def choice(fold: bool) -> tuple:
        nonlocal at
        nodes = [row(fold)]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            nodes.append(row(fold))
        return "any", nodes

    return choice(False)


def compile_rules(patterns: list[str], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """A minimal automaton for all patterns: next states by (state, byte), and rules by state.

    ``backwards`` reads the text from its end and looks for matches everywhere: in a state
    whose rules include bit i, a match of pattern i starts at the byte just read. Otherwise
    it reads forwards from the start of a match. State 0 is the first one.
    """
    steps: list[tuple[frozenset, int]] = []  # by node: the bytes that lead on, and where
    skips: list[list[int]] = []

    def node() -> int:
        steps.append((frozenset(), -1))
        skips.append([])
        return len(steps) - 1

    def add(tree: tuple, start: int) -> int:
        """Lay out a tree from ``start``; returns the node behind it."""
        if tree[0] == "set":
            end = node()
            first = node()
            skips[start].append(first)
            steps[first] = (tree[1], end)
            return end
        if tree[0] == "all":
            for part in reversed(tree[1]) if backwards else tree[1]:
                start = add(part, start)
            return start
        if tree[0] == "any":
            end = node()
            for part in tree[1]:
                skips[add(part, start)].append(end)
            return end
        _, inner, least, most = tree
        for _ in range(least):
            start = add(inner, start)
        end = node()
        skips[start].append(end)
        if most is None:
            loop = node()
            skips[start].append(loop)
            back = add(inner, loop)
            skips[back] += [loop, end]
        for _ in range((most or least) - least):
            start = add(inner, start)
            skips[start].append(end)
        return end

    first = node()
    finals = {}
    for i, pattern in enumerate(patterns):
        start = node()
        skips[first].append(start)
        finals[add(parse(pattern), start)] = 1 << i

    def closure(nodes: set[int]) -> frozenset:
        open_nodes, found = list(nodes), set(nodes)
        while open_nodes:
            for x in skips[open_nodes.pop()]:
                if x not in found:
                    found.add(x)
                    open_nodes.append(x)
        return frozenset(x for x in found if steps[x][1] >= 0 or x in finals)

    begin = closure({first})
    states, table, accepts = {begin: 0}, [], []
    waiting = [begin]
    for state in waiting:
        accepts.append(sum({finals[x] for x in state if x in finals}))
        targets: list[set[int]] = [set() for _ in range(256)]
        for x in state:
            for byte in steps[x][0]:
                targets[byte].add(steps[x][1])
        known: dict[frozenset, int] = {}
        line = []
        for reached in map(frozenset, targets):
            if reached not in known:
                after = closure(set(reached) | ({first} if backwards else set()))
                if after not in states:
                    states[after] = len(states)
                    waiting.append(after)
                known[reached] = states[after]
            line.append(known[reached])
        table.append(line)
    return _minimise(np.array(table), np.array(accepts))


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart."""
    kinds, label = np.unique(accepts, return_inverse=True)
    while True:
        seen = np.column_stack([label, label[table]])
        _, first, new = np.unique(seen, axis=0, return_index=True, return_inverse=True)
        new = new.ravel()
        if len(first) == label.max() + 1:
            break
        label = new
    order = np.argsort(first)  # the first state keeps number 0
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return number[new[table[first[order]]]], accepts[first[order]]


def _linked(automaton: tuple[np.ndarray, np.ndarray]) -> list:
    """The first state as a list: the states that follow each byte, its rules, if it is final."""
    table, accepts = automaton
    rows: list[list] = [[] for _ in accepts]
    for i, (line, rules) in enumerate(zip(table.tolist(), accepts.tolist())):
        rows[i] += [*[rows[x] for x in line], rules, set(line) == {i}]
    return rows[0]


def scanner(rules: list[Rule]) -> Callable[[], Callable[[bytes], list[tuple[int, int, int]]]]:
    """Compile rules; the result makes a function from a text to its matches.

    Matches are (start, end, number of the rule) in bytes, by start and then rule. Those of
    one rule are leftmost, longest and do not overlap; those of different rules may.
    """
    combined = compile_rules([r.lead + r.value for r in rules], backwards=True)
    single = [[compile_rules([p], backwards=False) for p in (r.lead + r.value, r.lead)] for r in rules]
    least = [r.least for r in rules]

    def make() -> Callable[[bytes], list[tuple[int, int, int]]]:
        first = _linked(combined)
        forwards = [[_linked(a) for a in pair] for pair in single]

        def longest(state: list, text: bytes, start: int) -> int:
            end = start
            for at in range(start, len(text)):
                state = state[text[at]]
                if state[256]:
                    end = at + 1
                elif state[257]:
                    break
            return end

        def scan(text: bytes) -> list[tuple[int, int, int]]:
            starts = []
            state = first
            for back, byte in enumerate(reversed(text), 1):
                state = state[byte]
                if state[256]:
                    starts.append((len(text) - back, state[256]))
            found, free = [], [0] * len(forwards)
            for start, kinds in reversed(starts):
                for i, (whole, lead) in enumerate(forwards):
                    if kinds >> i & 1 and start >= free[i]:
                        free[i] = longest(whole, text, start)
                        if free[i] - longest(lead, text, start) >= least[i]:
                            found.append((start, free[i], i))
            return found
        return scan
    return make


def find_secrets(docs: DataFrame, text_col: str = "text",
                 rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of every credential in a text.

    Positions count characters from 0, the end is exclusive. Spans are in order of their
    start, then of the rules. A null or empty text has none.
    """
    rules = BASE_RULES + MORE_RULES if rules is None else rules
    make = scanner(rules)
    kinds = [r.kind for r in rules]
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def compute():
        scan = make()

        def spans(text: bytes) -> list[dict]:
            found = scan(text)
            if not found:
                return []
            # How many characters begin before each byte.
            begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
            places = np.concatenate([[0], np.cumsum(begins, dtype=np.int32)])
            return [{"kind": kinds[i], "start": places[start], "end": places[end]}
                    for start, end, i in found]
        return lambda texts: [pa.array([spans(t) for t in utf8(texts)], pa.list_(item))]

    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    return add_columns(docs, text_col, [T.StructField("secrets", T.ArrayType(span))], compute)

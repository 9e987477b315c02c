"""Cheapest edits that turn a sequence of speakers into an alternating conversation.

A conversation should read ``user, assistant, user, assistant …`` with at most one system turn
before. Turns are aligned with such a target by Wagner and Fischer's table of edit costs, for every
length that the target may have. Because all targets that end in the same speaker share their
endings, one table indexed by the number of speakers left holds the costs for all lengths. A first,
greedy repair bounds the cost, and cells whose surplus of turns or speakers alone costs more are left
out (Ukkonen's band). Backtracing gives each cheapest length's edits, and the first in ASCII order wins.

Long conversations are aligned block by block. The costs of all that follows a block,
by the speaker at its end, are carried backwards, so the edits are still the cheapest of the whole.
"""

from __future__ import annotations

from functools import lru_cache

#: Turns aligned in one table.
BLOCK = 64
#: Costs of edits, and of keeping a turn that breaks off.
DELETE, INSERT, REROLE, BROKEN = 3, 2, 2, 1
NEVER = 10 ** 12
#: A turn that must go. Others are their speaker's initial (``x``: no known one), as a capital if broken off.
DROP = "-"
#: The last speaker so far: nobody yet, system, user, assistant; and the costs left after the last turn.
SPEAKERS = ".sua"
END = (0, NEVER, NEVER, 0)


def _fit(turn: str, speaker: str) -> int:
    """Cost of keeping a turn as the speaker's."""
    if turn == DROP or speaker == "s" != turn.lower():
        return NEVER
    return (turn.lower() != speaker) * REROLE + turn.isupper() * BROKEN


def _next(speaker: str) -> str:
    return "a" if speaker == "u" else "u"


def _greedy_cost(turns: str, speaker: str, after: tuple[int, ...], last: bool) -> int:
    """Cost of a quick repair, what follows the block included."""
    cost = 0
    for turn in turns:
        if turn == DROP:
            cost += DELETE
        else:
            speaker = "s" if speaker == "." and turn in "sS" else _next(speaker)
            cost += _fit(turn, speaker)
    while last and after[SPEAKERS.index(speaker)] >= NEVER:
        speaker = _next(speaker)
        cost += INSERT
    return cost + after[SPEAKERS.index(speaker)]


class _Table:
    """``cost[i][j]``: aligning the turns from ``i`` with the last ``j`` speakers of a target."""

    def __init__(self, turns: str, end: str, limit: int, last: bool):
        self.turns, self.end = turns, end
        n, more, fewer = len(turns), limit // INSERT, limit // DELETE
        self.cost = [[NEVER] * (n + more + 2) for _ in range(n + 1)]
        for i in range(n, -1, -1):
            row, left = self.cost[i], n - i
            for j in range(max(0, left - fewer), left + more + 1):
                row[j] = min((cost for _, cost, _, _ in self.edits(i, j)), default=NEVER)
                if i == n and (last or not j):  # speakers left over can wait for the next block
                    row[j] = INSERT * j
        self.last = last

    def speaker(self, j: int) -> str:
        """The first of the last ``j`` speakers."""
        return self.end if j % 2 else _next(self.end)

    def edits(self, i: int, j: int):
        """Initial, cost in all and next cell of each edit at a cell, in ASCII order."""
        turns, cost = self.turns, self.cost
        if i < len(turns):
            yield "D", DELETE + cost[i + 1][j], i + 1, j
            if j:
                yield "I", INSERT + cost[i][j - 1], i, j - 1
                fit = _fit(turns[i], self.speaker(j))
                yield "K" if fit < REROLE else "R", fit + cost[i + 1][j - 1], i + 1, j - 1

    def backtrace(self, i: int, j: int) -> str:
        """The first of the cheapest edits in ASCII order."""
        out = []
        while i < len(self.turns):
            edit, _, i, j = next(e for e in self.edits(i, j) if e[1] == self.cost[i][j])
            out.append(edit)
        return "".join(out) + "I" * j


@lru_cache(maxsize=1 << 16)
def align_block(turns: str, speaker: str, after: tuple[int, ...], last: bool) -> tuple[int, str, str]:
    """Cost with what follows, edits and last speaker of a block that ``speaker`` comes before."""
    limit = _greedy_cost(turns, speaker, after, last) - min(after)
    found = []
    for end in "au":
        rest = after[SPEAKERS.index(end)]
        if rest >= NEVER and end == "u":
            continue
        table = _Table(turns, end, limit, last)
        # Where the target begins: here, or behind a system turn that opens the conversation.
        begins = [(0, 0, "", speaker)]
        if speaker == ".":
            begins += [(i + 1, DELETE * i + _fit(t, "s"), "D" * i + "K", "s")
                       for i, t in enumerate(turns) if t in "sS" and DELETE * i <= limit]
        for i, cost, edits, before in begins:
            for j, more in enumerate(table.cost[i]):
                if j and table.speaker(j) != _next(before):
                    continue
                left = rest if j else after[SPEAKERS.index(before)]
                found.append((cost + more + left, edits, table, i, j, end if j else before))
    least = min(f[0] for f in found)
    edits, final = min((edits + table.backtrace(i, j), final)
                       for cost, edits, table, i, j, final in found if cost == least)
    return least, edits, final


def align(turns: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and its edits: D, I, K or R (delete, insert, keep, rerole)."""
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)] or [""]
    after = [END]
    for n, block in enumerate(reversed(blocks[1:])):
        after.append(tuple(min(NEVER, align_block(block, s, after[-1], n == 0)[0]) for s in SPEAKERS))
    speaker, edits, total = ".", [], None
    for n, block in enumerate(blocks):
        cost, own, speaker = align_block(block, speaker, after[len(blocks) - 1 - n], n == len(blocks) - 1)
        total = cost if total is None else total
        edits.append(own)
    return total, "".join(edits)

"""Removal of bracketed markup that nests to any depth.

The text is cut at its marks. A running sum over the marks, 1 for an opening and -1 for a closing
one, gives the level of each; on one level opening and closing marks take turns, so in the order of
levels and places each closing mark follows the opening one that it closes. Marks without a partner
stay in the text. No pattern repeats or nests, so neither depth nor length strains Java's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import let, running

#: Stands between pieces of text; does not occur in XML text.
CUT = "\u0002"


def cut_at(text: Column, marks: str) -> Column:
    """array<string>: the text before the first mark, then one piece from each mark on."""
    return F.split(F.regexp_replace(text, marks, CUT + "$0"), CUT, -1)


def without_closed(pieces: str, opening: str, closing: str, other: str = "") -> Column:
    """Text of the array column `pieces` without its closed pairs of marks and all between them.

    `other`, if given, is an opening mark of pairs that stay unless they lie within one that goes.
    """
    opens = f"startswith(p, '{opening}')" + (f" OR startswith(p, '{other}')" if other else "")
    moves = f"transform(parts, (p, i) -> CASE WHEN i = 0 THEN 0 WHEN {opens} THEN 1 WHEN startswith(p, '{closing}') THEN -1 ELSE 0 END)"
    marks = f"zip_with(moves, {running('moves')}, (move, depth) -> struct(depth + greatest(move, 0) AS level, move AS move))"
    marks = f"filter(transform({marks}, (m, i) -> struct(m.level AS level, i AS at, m.move AS move)), m -> m.move != 0)"
    following = "zip_with(slice(marks, 1, greatest(size(marks) - 1, 0)), slice(marks, 2, greatest(size(marks) - 1, 0)), (x, y) -> struct(x, y))"
    closed = f"filter({following}, n -> n.x.level = n.y.level AND n.x.move = 1 AND startswith(parts[n.x.at], '{opening}'))"
    pairs = let("marks", f"sort_array({marks})", f"sort_array(transform({closed}, n -> struct(n.x.at AS first, n.y.at AS last)))")

    def between(after: str, upto: str) -> str:
        """The pieces from the one that ends a pair to the one that begins the next, without the closing mark."""
        return f"substring(array_join(slice(parts, {after} + 1, {upto} - {after}), ''), if({after} > 0, {len(closing) + 1}, 1))"

    ends = running("transform(pairs, q -> q.last)", "greatest(a, b)")
    outer = f"filter(zip_with(pairs, {ends}, (q, e) -> struct(q.first AS first, e AS after)), o -> o.first > o.after)"
    tail = let("final", "coalesce(array_max(transform(pairs, q -> q.last)), 0)", between("final", "size(parts)"))
    kept = f"concat(array_join(transform({outer}, o -> {between('o.after', 'o.first')}), ''), {tail})"
    return F.expr(f"if(size({pieces}) = 1, {pieces}[0], {let('parts', pieces, let('moves', moves, let('pairs', pairs, kept)))})")

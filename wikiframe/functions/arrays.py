"""Array expressions, as SQL text, whose time grows in proportion to the array.

Text keeps the plans quick to build: an expression of a hundred functions goes to Spark in one call.
"""

from __future__ import annotations

#: Elements scanned together; a scan copies its result once for each element of a block.
BLOCK = 256


def let(name: str, value: str, use: str) -> str:
    """`use` with `name` standing for `value`, which is computed once however often it is read."""
    return f"transform(array({value}), {name} -> {use})[0]"


def running(values: str, merge: str = "a + b") -> str:
    """Array of what `merge` makes of all elements before each place, beginning with 0.

    merge is an associative expression of a and b for which 0 is neutral. Long arrays are scanned in
    blocks and then over the blocks, so that no growing array is copied for every element.
    """

    def merged(a: str, b: str) -> str:
        return let("a", a, let("b", b, merge)) if merge != "a + b" else f"{a} + {b}"

    def before(part: str) -> str:
        return (
            f"aggregate({part}, struct(0 AS total, slice(array(0), 1, 0) AS seen), (acc, x) -> "
            f"struct({merged('acc.total', 'x')} AS total, array_append(acc.seen, acc.total) AS seen), acc -> acc.seen)")

    blocks = f"transform(sequence(0, CAST((size(all_values) - 1) DIV {BLOCK} AS INT)), block -> slice(all_values, block * {BLOCK} + 1, {BLOCK}))"
    totals = f"transform(parts, part -> aggregate(part, 0, (t, x) -> {merged('t', 'x')}))"
    in_blocks = let("parts", blocks, (
        f"flatten(zip_with(transform(parts, part -> {before('part')}), {before(totals)}, "
        f"(seen, total) -> transform(seen, x -> {merged('total', 'x')})))"))
    return let("all_values", values, f"if(size(all_values) <= {BLOCK}, {before('all_values')}, {in_blocks})")

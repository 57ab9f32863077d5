"""Document fingerprints: a Merkle tree over paragraphs and sections, in built-in functions only.

A paragraph is a line, and its SHA-256 is a leaf. A section hashes its leaves, and the root hashes
the sections. Equal roots therefore mean equal texts, and where roots differ, only the sections
whose hashes differ need be opened to find the edit. A section starts at a Markdown heading, after a
blank line, or after a paragraph whose hash says so, which one in eight does. All three depend on
nearby content alone, so an insertion leaves the sections after it as they were.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.llm.documents import sanitize_text
from itemgauge.llm.expressions import evaluate_once, running_totals, total

_HASH_DIGITS = 64


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``fingerprint`` and the whole ``tree`` of every row, without a shuffle.

    A null text has the fingerprint of the empty one, and a long text is hashed whole. Null ids and
    repeated rows are treated like any row, other columns are ignored, and no rows give no rows.
    """
    trees = docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """The ``root`` and the ``sections``, each with its ``hash`` and its ``paragraphs``.

    A paragraph has a ``hash`` and a ``size``: its characters, and one for the end of the line. The
    levels are hashed with different prefixes, so that no text can pose as a list of hashes.
    """

    def leaf(line: Column) -> Column:
        size = F.length(line) + 1
        return F.struct(_hash("paragraph", line).alias("hash"), size.alias("size"))

    def crown(sections: Column) -> Column:
        root = _hash("document", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    def from_lines(lines: Column) -> Column:
        return evaluate_once(
            F.transform(lines, leaf), lambda leaves: _build_sections(lines, leaves)
        )

    return evaluate_once(
        evaluate_once(F.split(sanitize_text(text), "\n"), from_lines), crown
    )


def tree_similarity(first: Column, second: Column) -> Column:
    """The share of two trees' characters that lies in paragraphs that both have, from 0 to 1.

    A paragraph that a text repeats counts once. Equal texts, also empty ones, give 1.
    """

    def weight(leaves: Column) -> Column:
        sizes = F.transform(
            leaves, lambda leaf: F.substr(leaf, F.lit(_HASH_DIGITS + 1))
        )
        return total(sizes.cast("array<int>"))

    def share(both: Column) -> Column:
        return (
            2
            * weight(F.array_intersect(both[0], both[1]))
            / (weight(both[0]) + weight(both[1]))
        )

    def distinct_leaves(tree: Column) -> Column:
        spelled = F.transform(
            _leaves(tree), lambda leaf: F.concat(leaf["hash"], leaf["size"])
        )
        return F.array_distinct(spelled)

    def compare(trees: Column) -> Column:
        partly = evaluate_once(F.transform(trees, distinct_leaves), share)
        return F.when(trees[0].root == trees[1].root, 1.0).otherwise(partly)

    return evaluate_once(F.array(first, second), compare)


def locate_edits(old: Column, new: Column) -> Column:
    """The paragraphs that were ``removed`` from one tree and ``added`` in the other.

    Each has its ``section`` and ``paragraph`` number, and its ``start`` and ``length`` in
    characters of its own text, all from 0. Sections that both trees have are not opened. A
    paragraph that was only moved or repeated changes the root but is not listed.
    """

    def compare(trees: Column) -> Column:
        removed = _diff_paragraphs(trees[0], trees[1])
        added = _diff_paragraphs(trees[1], trees[0])
        return F.struct(removed.alias("removed"), added.alias("added"))

    return evaluate_once(F.array(old, new), compare)


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_sections(lines: Column, leaves: Column) -> Column:
    def is_border(place: Column) -> Column:
        previous = place - 1
        return (
            (place == 0)
            | (place == F.size(lines))
            | F.get(lines, place).startswith("#")
            | (
                F.get(lines, previous).isin("", "\r")
                & ~F.get(lines, place).isin("", "\r")
            )
            | (F.get(leaves, previous)["hash"] < "2")
        )

    def section(paragraphs: Column) -> Column:
        digest = _hash("section", F.array_join(paragraphs["hash"], ""))
        return F.struct(digest.alias("hash"), paragraphs.alias("paragraphs"))

    def between(borders: Column) -> Column:
        starts = F.slice(borders, 1, F.size(borders) - 1)
        return F.transform(
            starts, lambda at, no: F.slice(leaves, at + 1, borders[no + 1] - at)
        )

    borders = F.filter(F.sequence(F.lit(0), F.size(lines)), is_border)
    return F.transform(evaluate_once(borders, between), section)


def _leaves(tree: Column) -> Column:
    return F.flatten(tree.sections.paragraphs)


def _diff_paragraphs(tree: Column, other: Column) -> Column:
    """The paragraphs of ``tree`` that ``other`` lacks, found by opening the differing sections."""

    def paragraphs_of(number: Column, firsts: Column, starts: Column) -> Column:
        def located(leaf: Column, within: Column) -> Column:
            paragraph = (firsts[number] + within).cast("int")
            place = F.struct(
                number.alias("section"),
                paragraph.alias("paragraph"),
                starts[paragraph].alias("start"),
                (leaf["size"] - 1).alias("length"),
            )
            return F.struct(leaf["hash"].alias("hash"), place.alias("place"))

        return F.transform(tree.sections[number].paragraphs, located)

    def opened(tables: Column) -> Column:
        differing = _find_missing_indices(tree.sections["hash"], other.sections["hash"])
        return F.flatten(
            F.transform(differing, lambda no: paragraphs_of(no, tables[0], tables[1]))
        )

    def unmatched(leaves: Column) -> Column:
        differing = _find_missing_indices(leaves["hash"], _leaves(other)["hash"])
        return F.transform(differing, lambda no: leaves[no].place)

    firsts = running_totals(
        F.transform(tree.sections, lambda section: F.size(section.paragraphs))
    )
    starts = running_totals(_leaves(tree)["size"])
    return evaluate_once(evaluate_once(F.array(firsts, starts), opened), unmatched)


def _find_missing_indices(hashes: Column, others: Column) -> Column:
    """The places of the ``hashes`` that are not among ``others``, by one sort of both together.

    After sorting, a hash that both have follows its twin. Of equal hashes, the first place is
    given.
    """

    def entry(digest: Column, place: Column) -> Column:
        return F.struct(digest.alias("hash"), place.alias("place"))

    def without_twin(merged: Column) -> Column:
        def is_first(one: Column, no: Column) -> Column:
            return (one.place >= 0) & ~one["hash"].eqNullSafe(
                F.get(merged, no - 1)["hash"]
            )

        return F.sort_array(F.filter(merged, is_first).place)

    theirs = F.transform(others, lambda digest: entry(digest, F.lit(-1)))
    return evaluate_once(
        F.sort_array(F.concat(F.transform(hashes, entry), theirs)), without_twin
    )

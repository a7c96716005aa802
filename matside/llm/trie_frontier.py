"""Find all word pairs at edit distance 1 with a join-based, breadth-first traversal of tries over the vocabulary.

A *state* records that a ``word`` has been consumed up to ``position``, reaching a trie ``node`` with 0 or 1 ``edits``.
Each level joins the frontier of states to that level's edge table. A state has found a neighbour when it has used its
edit, consumed its whole word and reached a terminal node. A state joins to at most one edge per letter of the alphabet,
so words that share a prefix are never compared pairwise.

Four optimizations limit the frontier size and the number of levels:

* Each ``size`` has its own trie, containing the words of that length and those one letter longer. A sequence such as
  ``noooo``, ``nooooo`` and so on is thus spread over many shallow tries, which are all traversed in parallel.
* Paths are compressed: an edge runs from one branching node to the next, so a very long word adds no levels.
* Every word is also traversed backwards, through a trie of reversed words. One direction always reaches the edit in the
  second half, so the traversal starts halfway down and skips the dense part of the trie (Mihov and Schulz, 2004).
* Only deletions and substitutions with a later letter are tried. The other edits follow by symmetry.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.operators.skew import HotKeys, find_hot_keys, salted_join
from matside.sources.scratch import materialize

# A node is identified by its trie and its prefix.
_NODE_KEY = ["backward", "size", "node"]

_LETTER = "substr(word, position + 1, 1)"
_HAS_SIZE = "length(word) = size"

# The length of the longest common prefix of two different words, found by binary search.
_COMMON_PREFIX_LENGTH = """aggregate(sequence(int(log2(length(first))), 0, -1), 0, (known, bit) ->
    if(left(first, known + (1 << bit)) = left(last, known + (1 << bit)), known + (1 << bit), known))"""


def _outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Build the outgoing edges of the frontier's nodes from the states with no edits.

    An edge label consists of an ``initial`` and a ``tail``. Only edges that lead to a word of the trie's size are kept.
    """
    by_edge = frontier.filter("edits = 0").groupBy(
        *_NODE_KEY, F.expr(f"{_LETTER} AS initial")
    )
    reaches_terminal = F.expr(f"bool_or({_HAS_SIZE}) AS is_useful")
    edges = by_edge.agg(
        F.min("word").alias("first"), F.max("word").alias("last"), reaches_terminal
    ).filter("is_useful")
    tail = f"substr(if(first = last, first, left(first, {_COMMON_PREFIX_LENGTH})), length(node) + 2) AS tail"
    return edges.selectExpr(*_NODE_KEY, "initial", tail, "first != last AS forks")


def _advance_frontier(frontier: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Advance each state along the edges that match its word exactly or with one substitution."""
    states = frontier.selectExpr(
        "*", f"{_LETTER} AS letter", f"edits = 0 AND {_HAS_SIZE} AS may_replace"
    )
    return (
        salted_join(
            states,
            _outgoing_edges(frontier),
            _NODE_KEY,
            spread_by=["word"],
            hot=hot_keys,
        )
        .filter("initial = letter OR (may_replace AND initial > letter)")
        .filter("forks OR edits = 1 OR initial != letter")
        .filter("substr(word, position + 2, length(tail)) = tail")
        .selectExpr(
            "backward",
            "size",
            "word",
            "position + 1 + length(tail) AS position",
            "node || initial || tail AS node",
            "edits + int(initial != letter) AS edits",
        )
    )


def _with_deletions(states: DataFrame) -> DataFrame:
    """Add states that delete a longer word's next letter. In a run of equal letters, only the last needs deleting."""
    can_delete = (
        f"edits = 0 AND NOT {_HAS_SIZE} AND {_LETTER} != substr(word, position + 2, 1)"
    )
    expanded_df = states.selectExpr(
        "*", f"explode(if({can_delete}, array(0, 1), array(0))) AS skip"
    )
    return expanded_df.withColumns(
        {name: F.col(name) + F.col("skip") for name in ("position", "edits")}
    ).drop("skip")


def find_one_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return every ``(word, neighbour)`` pair in a materialized table of distinct, non-empty words.

    Neighbours differ by one inserted, deleted or substituted code point. Each traversal level is materialized. The
    number of levels is the maximum, over all words, of the positions in a word's second half where other words of the
    same or an adjacent length branch off.
    """
    initial_states = (
        vocabulary.selectExpr(
            "stack(2, false, word, true, reverse(word)) AS (backward, word)"
        )
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .selectExpr(
            "*", "size >> 1 AS position", "left(word, size >> 1) AS node", "0 AS edits"
        )
    )
    frontier = _with_deletions(initial_states)
    match_dfs = []
    hot_keys = find_hot_keys(frontier, *_NODE_KEY)
    while not (match_dfs and frontier.isEmpty()):
        states = _with_deletions(
            materialize(_advance_frontier(frontier, hot_keys), "frontier")
        )
        match_dfs.append(states.filter("edits = 1 AND length(node) = size"))
        frontier = states.filter("length(node) < size")
        # A node gets its states from its parent, so only hot nodes can have hot children.
        hot_keys = find_hot_keys(frontier, *_NODE_KEY) if hot_keys else hot_keys

    pairs = reduce(DataFrame.union, match_dfs).withColumns(
        {
            name: F.expr(f"if(backward, reverse({name}), {name})")
            for name in ("word", "node")
        }
    )
    # Deduplicate: words with the same first half were already paired by the forward traversal.
    unique_pairs = pairs.filter(
        "NOT (backward AND startswith(node, left(word, size >> 1)))"
    )
    return unique_pairs.selectExpr(
        "stack(2, word, node, node, word) AS (word, neighbour)"
    )

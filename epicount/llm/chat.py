"""Format conversations as training windows of a bounded number of tokens.

A conversation is a sequence of turns, which are never split. A window takes
turns as long as they fit its budget; the next one begins with the system turns
and the last turns before it, so far as these fit beside its first new turn.
Only a turn that is longer than the budget makes a longer window, which it has
for itself. What the model is to learn, the text of assistant turns, is listed
as spans; repeated turns are never in them, so each assistant text is learned
once.

In a window every turn reads ``<|turn|>role<|text|>text<|end|>``. Strings that
control this or other usual templates are defused inside roles and texts by a
backslash after their first character, one more than they had, so they can be
restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: that of <|...|>, <s>,
# </s>, [INST] and [/INST].
CONTROL_REST = r"\||/?s>|/?INST\]"
MARKS = 3  # tokens of TURN, TEXT and END
# What byte-level vocabularies never merge across: a run of letters, digits or
# other characters with the blank before it, or white space.
PIECE = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def escape(text: Column) -> Column:
    """Defuse control strings; null becomes the empty string."""
    return F.coalesce(F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_REST})", r"$1$2\\"), F.lit(""))


def unescape(text: Column) -> Column:
    """Restore what :func:`escape` changed."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={CONTROL_REST})", "$1$2")


def count_tokens(text: Column) -> Column:
    """Number of tokens of a text, estimated from above; null has none.

    Each ``PIECE`` counts as a token for every two bytes, the last may be
    alone. Vocabularies of some ten thousand pieces rarely need more.
    """
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    count = F.aggregate(pieces, F.lit(0), lambda n, piece: n + ((F.octet_length(piece) + 1) / 2).cast("int"))
    return F.coalesce(count, F.lit(0))


def _cuts(turns: Column, system: Column, other: Column, budget: int, history: int) -> Column:
    """First turn of each window and the earlier turns that it repeats, as places from 1.

    ``system`` and ``other`` are the places of the system turns and of all others.
    """

    def last(places: Column, n: Column, tokens: int) -> Column:
        """The last of the first ``n`` places, latest first; more turns do not fit in ``tokens``."""
        most = tokens // MARKS
        return F.reverse(F.slice(places, F.greatest(n - most + 1, F.lit(1)), F.least(n, F.lit(most))))

    def repeat(so_far: Column, place: Column) -> Column:
        turn = F.get(turns, place - 1)
        fits = (so_far.filled + turn.tokens <= budget) & (turn.system | (so_far.history + turn.tokens <= history))
        return F.struct(
            F.when(fits, F.array_append(so_far.again, place)).otherwise(so_far.again).alias("again"),
            F.when(fits, so_far.filled + turn.tokens).otherwise(so_far.filled).alias("filled"),
            # History has no gaps: it ends at the first turn that does not fit.
            F.when(turn.system, so_far.history).when(fits, so_far.history + turn.tokens)
            .otherwise(F.lit(history + 1)).alias("history"),
        )

    def take(so_far: Column, turn: Column) -> Column:
        place = so_far.place + 1
        n_system = so_far.n_system + turn.system.cast("int")

        def state(filled: Column, cuts: Column) -> Column:
            return F.struct(place.alias("place"), n_system.alias("n_system"), filled.alias("filled"), cuts.alias("cuts"))

        begun = F.aggregate(
            F.concat(
                last(system, so_far.n_system, budget), last(other, so_far.place - so_far.n_system, history)
            ),
            F.struct(
                F.array().cast("array<int>").alias("again"), turn.tokens.alias("filled"), F.lit(0).alias("history")
            ),
            repeat,
            lambda new: state(
                new.filled,
                F.array_append(so_far.cuts, F.struct(place.alias("first"), F.sort_array(new.again).alias("again"))),
            ),
        )
        filled = so_far.filled + turn.tokens
        return F.when(filled > budget, begun).otherwise(state(filled, so_far.cuts))

    start = F.struct(
        F.lit(0).alias("place"), F.lit(0).alias("n_system"), F.lit(budget).alias("filled"),
        F.array().cast("array<struct<first:int,again:array<int>>>").alias("cuts"),
    )
    return F.aggregate(turns, start, take, lambda end: end.cuts)


def _loss_spans(parts: Column, n_repeated: Column) -> Column:
    """Start and length of the texts to be learned in the joined ``parts``."""

    def step(so_far: Column, part: Column) -> Column:
        start, length = so_far.at + F.length(part.head), F.length(part.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (so_far.place + 1).alias("place"), (start + length + len(END)).alias("at"),
            F.when(part.learned & (so_far.place >= n_repeated), F.array_append(so_far.spans, span))
            .otherwise(so_far.spans).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("place"), F.lit(1).alias("at"), none.alias("spans"))
    return F.aggregate(parts, start, step, lambda end: end.spans)


def windows(turns: DataFrame, fresh: int = 1024, history: int = 256) -> DataFrame:
    """Training windows: conv_id, window, text, n_repeated and loss_spans.

    Takes ``conv_id``, ``turn``, ``role``, ``text`` and, if there is one,
    ``n_tokens`` with the exact number of tokens of role and text. A window has at most
    ``fresh + history`` tokens, unless a single turn has more; at most
    ``history`` of them are repeated turns other than system turns. Tokens are
    ``n_tokens``, else those of role and text by :func:`count_tokens`, and the
    marks of a turn.
    ``n_repeated`` is the number of turns at the start of ``text`` that earlier
    windows hold already; ``loss_spans`` are the start (from 1) and length, in
    characters of ``text``, of what is to be learned. Null texts and roles are
    empty. Turns with equal numbers are ordered by role and text, and repeated
    rows stay. Turns without conv_id form one conversation. An empty table
    gives no windows. All turns of a conversation meet in one row.
    """
    tokens = count_tokens(escape(F.col("role"))) + count_tokens(escape(F.col("text")))
    if "n_tokens" in turns.columns:
        tokens = F.coalesce(F.col("n_tokens").cast("int"), tokens)
    tokens = tokens + MARKS
    talks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", tokens.alias("tokens")))).alias("turns")
    )
    is_role = lambda turn, role: F.coalesce(turn.role == role, F.lit(False))
    places = lambda wanted: F.filter(
        F.transform("turns", lambda turn, i: F.when(wanted(turn), i + 1)), lambda place: place.isNotNull()
    )
    # Through a generator of one row, so that the arrays are made once and not
    # again wherever they are looked up.
    talks = talks.select("conv_id", F.inline(F.array(F.struct(
        F.transform("turns", lambda turn: F.struct(
            turn.tokens.alias("tokens"),
            is_role(turn, "system").alias("system"),
            is_role(turn, "assistant").alias("learned"),
            F.concat(F.lit(TURN), escape(turn.role), F.lit(TEXT)).alias("head"),
            escape(turn.text).alias("body"),
        )).alias("turns"),
        places(lambda turn: is_role(turn, "system")).alias("system"),
        places(lambda turn: ~is_role(turn, "system")).alias("other"),
    ))))
    cuts = _cuts(F.col("turns"), F.col("system"), F.col("other"), fresh + history, history)

    def window(cut: Column, i: Column) -> Column:
        end = F.coalesce(F.get("cuts", i + 1).first, F.size("turns") + 1)
        again = F.transform(cut.again, lambda place: F.get("turns", place - 1))
        return F.struct(
            i.alias("window"), F.size(cut.again).alias("n_repeated"),
            F.concat(again, F.slice("turns", cut.first, end - cut.first)).alias("parts"),
        )

    return talks.select("conv_id", "turns", cuts.alias("cuts")).select(
        "conv_id", F.inline(F.transform("cuts", window))
    ).select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda part: F.concat(part.head, part.body, F.lit(END))), "").alias("text"),
        "n_repeated",
        _loss_spans(F.col("parts"), F.col("n_repeated")).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read from their text alone.

    Per conv_id: n_turns; turns (role, line end, text, line end of every turn,
    once); loss (all text to be learned, in order) and formatted_chars.
    """
    pieces = F.split("text", r"<\|turn\|>")
    turns = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))
    line_end = F.lit("\n")

    def plain(turn: Column) -> Column:
        role, text = F.substring_index(turn, TEXT, 1), F.substring_index(turn, TEXT, -1)
        return F.concat(unescape(role), line_end, unescape(F.substring_index(text, END, 1)), line_end)

    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s.start, s.length)))
    read = formatted.select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform(turns, plain), "").alias("turns"),
            F.array_join(learned, "").alias("loss"),
        ).alias("w"),
        F.size(turns).alias("n"),
        F.length("text").alias("chars"),
    )
    return read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list("w")).alias("w"),
        F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns",
        F.array_join("w.turns", "").alias("turns"), F.array_join("w.loss", "").alias("loss"), "formatted_chars",
    )


def digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what their windows hold."""
    sha = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return read_back(windows(turns)).select(
        "conv_id", "n_turns", sha("turns").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), sha("loss").alias("loss_sha256"), "formatted_chars",
    )

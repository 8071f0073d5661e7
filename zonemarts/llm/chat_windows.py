"""Format conversations as bounded-length training examples, entirely in the JVM.

Prefix sums of token counts split a conversation into spans of whole turns. A window contains the
system turn, the turns just before its span as history, and the span. The loss mask covers only the
span's assistant messages, so each is a training target exactly once.

The turn template is ``<s>role<|text|>text</s>``. A control string inside a role or text is escaped
with a backslash after its first character. If backslashes are already there, one more is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.llm.frames import with_offsets
from zonemarts.sources.scratch import materialize

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"
# The template's markers, plus other strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
)
# Overhead for the three markers and the role, added when the caller supplies a token counter.
TOKENS_PER_TURN = 4

# Turns whose numbers differ only in this many low bits have their tokens summed in one task.
CHUNK_BITS = 8


def format_windows(
    conversations: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Split ``conv_id, turn, role, text`` rows into windows and return one row per window.

    The output columns are ``conv_id``, ``first_token`` (the span's offset in its conversation),
    ``formatted``, ``loss_spans`` (zero-based ``start`` and ``length``, in code points),
    ``n_repeated`` (leading turns repeated from an earlier window), ``n_tokens`` and
    ``over_budget``. Turns are never split or truncated: a window is over budget if one turn doesn't
    fit alongside the system turn, and may be if the system turn uses more than three quarters of
    the budget.

    By default each UTF-8 byte counts as one token, an upper bound for any byte-level BPE. A window
    within budget is therefore guaranteed to fit, and one over budget may still fit. For fuller
    windows, pass the model's token counter as ``count_tokens``; ``TOKENS_PER_TURN`` is added to
    each count.

    The system turn is the first turn, if its role is ``system``. Turns are ordered by number (nulls
    last), then role and text; duplicate rows are kept as separate turns. A null role or text is
    treated as empty, and a null ``conv_id`` as a regular id. Other columns are dropped, and empty
    input returns no rows.
    """
    if max_tokens < 4 or history_tokens < 0:
        raise ValueError(
            "the budget must be at least 4 tokens, and the history not negative"
        )
    turns = _turns_with_offsets(conversations, count_tokens).selectExpr(
        "*",
        f"greatest({max_tokens} - coalesce(system.tokens, 0), {max_tokens // 4}) AS room",
        f"least({history_tokens}, room DIV 2) AS history",
        "room - history AS stride",
        f"IF(start + tokens <= {max_tokens}, 0, start DIV stride) AS own_cell",
    )
    # Bucket turns by start offset, and replicate them to buckets that may need them as history.
    buckets = (
        turns.selectExpr(
            "*", "explode(sequence(own_cell, (start + history) DIV stride)) AS cell"
        )
        .repartition("conv_id", "cell")
        .groupBy("conv_id", "cell", "room", "history")
        .agg(
            F.expr("first(system) AS system"),
            F.expr(
                "sort_array(collect_list((start, tokens, own_cell, piece))) AS turns"
            ),
        )
        .selectExpr("*", "filter(turns, t -> t.own_cell = cell) AS own")
        .filter("size(own) > 0")
    )
    return _render_windows(_build_windows(buckets)).selectExpr(
        "*", f"n_tokens > {max_tokens} AS over_budget"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the original ``role`` and ``text`` of each turn."""
    bodies = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    )
    return F.transform(
        bodies,
        lambda body: F.struct(
            unescape(F.substring_index(body, TEXT_START, 1)).alias("role"),
            unescape(F.substring_index(body, TEXT_START, -1)).alias("text"),
        ),
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""
    return F.transform(
        loss_spans, lambda s: unescape(formatted.substr(s.start + 1, s.length))
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern() + r"\\", "$1")


def _control_prefix_pattern() -> str:
    """Build a regex matching the first character of a control string, whether escaped or not."""
    return (
        "(" + "|".join(rf"\Q{s[0]}\E(?=\\*+\Q{s[1:]}\E)" for s in CONTROL_STRINGS) + ")"
    )


def _turns_with_offsets(
    conversations: DataFrame, count_tokens: Callable[[Column], Column] | None
) -> DataFrame:
    """Format each turn and attach its token offset and its conversation's system turn.

    The output columns are ``conv_id, start, tokens, piece, system``.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    header = F.concat(F.lit(TURN_START), escape(role), F.lit(TEXT_START))
    if count_tokens is None:
        n_tokens = (
            F.octet_length("header")
            + F.octet_length("body").cast("long")
            + len(TURN_END)
        )
    else:
        n_tokens = count_tokens(F.col("body")).cast("long") + TOKENS_PER_TURN
    turns = (
        conversations.select(
            "conv_id", F.expr("bigint(turn)"), role, text, header, escape(text)
        )
        .toDF("conv_id", "turn", "role", "text", "header", "body")
        .withColumn("tokens", n_tokens)
        .withColumn("chunk", F.expr(f"coalesce(turn >> {CHUNK_BITS}, {2**62})"))
    )
    turn_struct = "struct(header, body, tokens, role = 'assistant' AS is_target)"
    system_struct = (
        f"IF(role = 'system', (text, {turn_struct} AS piece), NULL) AS system"
    )
    first_turn = F.expr(f"min((chunk, turn, role, {system_struct}))")
    # Only conversations that span several chunks need a join to find their first turn.
    first_turns = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        first_turn.alias("opening"), F.expr("min(chunk) < max(chunk) AS is_long")
    )
    return (
        with_offsets(turns, "conv_id", "chunk", ["turn", "role", "text"], "tokens")
        .withColumn(
            "chunk_opening", first_turn.over(Window.partitionBy("conv_id", "chunk"))
        )
        .join(
            materialize(first_turns.filter("is_long")),
            F.expr("conv_id <=> long_id"),
            "left",
        )
        .withColumn("system", F.expr("coalesce(opening, chunk_opening).system.piece"))
        .selectExpr(
            "conv_id", "offset AS start", "tokens", f"{turn_struct} AS piece", "system"
        )
    )


def _build_windows(buckets: DataFrame) -> DataFrame:
    """Build windows with the columns ``conv_id, first_token, repeated, fresh``.

    A bucket's last turn gets a separate window if it would overflow the token budget.
    """
    system_tokens = "coalesce(system.tokens, 0)"
    end_offset = "element_at(own, -1).start + element_at(own, -1).tokens"
    fits = f"size(own) = 1 OR {end_offset} - greatest(own[0].start, {system_tokens}) <= room"
    spans = f"IF({fits}, array(own), array(slice(own, 1, size(own) - 1), slice(own, -1, 1)))"
    return (
        buckets.selectExpr("*", f"explode({spans}) AS span")
        .selectExpr(
            "*",
            "span[0].start AS first_token",
            "element_at(span, -1).start + element_at(span, -1).tokens AS span_end",
            f"greatest(first_token - history, span_end - room, {system_tokens}) AS earliest",
        )
        .selectExpr(
            "conv_id",
            "first_token",
            """concat(
                filter(array(system), s -> s IS NOT NULL AND first_token > 0),
                filter(turns, t -> t.start >= earliest AND t.start < first_token).piece
            ) AS repeated""",
            "span.piece AS fresh",
        )
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def concat_turns(turns: str) -> str:
        return f"concat_ws('', transform({turns}, p -> p.header || p.body || '{TURN_END}'))"

    loss_spans = f"""aggregate(
        fresh,
        (length({concat_turns("repeated")}) AS chars,
         CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, p) -> (
            done.chars + length(p.header) + length(p.body) + {len(TURN_END)} AS chars,
            IF(
                p.is_target,
                array_append(
                    done.spans, (done.chars + length(p.header) AS start, length(p.body) AS length)
                ),
                done.spans
            ) AS spans
        ),
        done -> done.spans
    )"""
    return windows.selectExpr(
        "conv_id",
        "first_token",
        f"{concat_turns('concat(repeated, fresh)')} AS formatted",
        f"{loss_spans} AS loss_spans",
        "size(repeated) AS n_repeated",
        "aggregate(concat(repeated, fresh), 0L, (total, p) -> total + p.tokens) AS n_tokens",
    )

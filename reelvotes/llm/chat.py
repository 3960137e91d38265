"""From chat logs to training text with a loss mask. Built-in functions only.

A log has one row per event: ``conv_id``, the ``turn`` that it concerns, a sequence number ``seq``, a ``kind``,
a ``role`` and a ``text``. The kinds are

* ``message``, ``edit`` and ``regenerate``: the turn starts over with this text;
* ``delta``: this text is appended to the turn;
* ``delete``: the turn goes, unless a later event starts it over.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside a role or text, ``<|`` becomes ``<\\|``, and
any backslashes already between the two gain one more. So no text can forge a marker, and escaping can be undone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from reelvotes.llm.expressions import bind_once, prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Stands for a line end inside a role, where a real one would end the role.
ROLE_LINE_END = "<|newline|>"
MESSAGE_START_KINDS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` with nothing left in it that looks like a marker."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A log with one ``message`` for each row of finished ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows that share a turn number, equal ones too, stay separate messages, since each gets a ``slot`` of its own.
    No result depends on which, so a task that is run again may number its rows differently.
    """
    return turns.selectExpr(
        "conv_id",
        "turn",
        "monotonically_increasing_id() AS slot",
        "0L AS seq",
        "'message' AS kind",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )


def _replay_message_events(history: Column) -> Column:
    """The ``turn`` and the ``message`` that one message's sorted events leave, or null if they delete it."""
    resets = transform(
        history, lambda event, at: when(event["appends"], 0).otherwise(at)
    )

    def outcome(live: Column) -> Column:
        role = coalesce(
            try_element_at(array_compact(history["role"]), lit(-1)), lit("")
        )
        message = struct(role.alias("role"), concat_ws("", live["text"]).alias("text"))
        return when(
            live[0]["kind"] != "delete",
            struct(live[0]["turn"].alias("turn"), message.alias("message")),
        )

    return bind_once(F.slice(history, array_max(resets) + 1, size(history)), outcome)


def _final_messages(events: Column) -> Column:
    """Cut sorted ``events`` into the history of each message, and fold those."""

    def if_first(event: Column, at: Column) -> Column:
        before = get(events, at - 1)
        return when(
            ~(
                event["turn"].eqNullSafe(before["turn"])
                & event["slot"].eqNullSafe(before["slot"])
            ),
            at,
        )

    def fold_each(starts: Column) -> Column:
        def folded(start: Column, at: Column) -> Column:
            end = coalesce(get(starts, at + 1), size(events))
            return bind_once(
                F.slice(events, start + 1, end - start), _replay_message_events
            )

        return transform(starts, folded)

    return sort_array(
        array_compact(bind_once(array_compact(transform(events, if_first)), fold_each))
    )["message"]


def reconstruct_conversations(
    events: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Fold a log into ``conv_id``, ``part`` and that part's final ``messages`` (``role``, ``text``) in order.

    A part covers ``turns_per_part`` turn numbers, so an endless conversation is spread over rows and tasks.
    ``whole`` marks the conversations that lie entirely in part 0. The log is shuffled once, after each task has
    gathered its own events.

    An optional ``slot`` column tells apart messages of one turn, which come in the order of their roles and texts.
    An event that is delivered twice counts once, and one of unknown kind is ignored. Events with equal ``seq``
    apply starts before deltas, then in the order of their texts. A null ``seq`` is the earliest and a null ``turn``
    the last. A message takes the last role that its events name; null roles and texts are empty.
    """
    turn = f"nvl(bigint(turn), {2**63 - 1})"
    slot = "slot" if "slot" in events.columns else "0 AS slot"
    log = events.filter(
        col("kind").isin(*MESSAGE_START_KINDS, "delta", "delete")
    ).selectExpr(
        "conv_id",
        f"{turn} div {turns_per_part} AS own_part",
        f"struct({turn} AS turn, {slot}, seq, kind = 'delta' AS appends, kind, role, text) AS event",
    )
    # The events of other parts also report to part 0, without their texts, so that it knows it is not the only one.
    reported = log.withColumn(
        "part", expr("explode(array_distinct(array(own_part, 0)))")
    )
    parts = reported.groupBy("conv_id", "part").agg(
        expr("bool_and(own_part = 0) AS whole"),
        bind_once(
            expr("sort_array(collect_set(if(part = own_part, event, NULL)))"),
            _final_messages,
        ).alias("messages"),
    )
    return parts.filter("size(messages) > 0")


def render_conversations(
    conversations: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Replace ``messages`` by ``formatted`` and ``loss_spans``.

    The spans (``start``, ``end``; code points, end exclusive) cover exactly the texts of ``trained_role``.
    """

    def pieces(message: Column) -> Column:
        role = replace(escape(message["role"]), lit("\n"), lit(ROLE_LINE_END))
        head = concat(lit(TURN_START), role, lit("\n"))
        trained = message["role"] == trained_role
        return struct(
            head.alias("head"),
            escape(message["text"]).alias("body"),
            trained.alias("trained"),
        )

    def span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn["trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    rendered = transform(
        "messages", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    turn_ends = prefix_scan(transform(rendered, lambda turn: length(turn)))
    escaped = conversations.withColumn("messages", transform("messages", pieces))
    return escaped.withColumns(
        {
            "formatted": concat_ws("", rendered),
            "loss_spans": array_compact(zip_with("messages", turn_ends, span)),
        }
    ).drop("messages")


def format_conversations(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """:func:`reconstruct_conversations`, then :func:`render_conversations`. A conversation is its parts in order."""
    return render_conversations(reconstruct_conversations(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn in rendered text."""

    def message(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        role = replace(role, lit(ROLE_LINE_END), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda _, at: at > 0), message
    )


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text of all spans, with nothing between them."""
    covered = transform(
        loss_spans,
        lambda span: substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return concat_ws("", transform(covered, lambda text: unescape(text)))


def _conversation_digests(parts: Column) -> Column:
    """The sizes and digests of all ``parts`` of a conversation, given in order."""

    def of_lines(lines: Column) -> Column:
        digest = sha2(concat_ws("", lines), 256)
        return struct(
            size(lines).cast("long").alias("n_turns"), digest.alias("turns_sha256")
        )

    def of_loss(loss: Column) -> Column:
        return struct(
            length(loss).cast("long").alias("loss_chars"),
            sha2(loss, 256).alias("loss_sha256"),
        )

    turns = flatten(transform(parts, lambda part: parse_turns(part["formatted"])))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss = concat_ws(
        "",
        transform(
            parts, lambda part: text_under_loss(part["formatted"], part["loss_spans"])
        ),
    )
    return struct(
        bind_once(lines, of_lines).alias("turns"),
        bind_once(loss, of_loss).alias("loss"),
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Per conversation, the sizes and SHA-256 digests of what can be read back from :func:`format_conversations`.

    This is for auditing an export. A ``whole`` conversation is digested where it lies. The parts of a longer one
    must meet in one row, because a digest cannot be put together from those of its parts.
    """
    part = struct("part", "formatted", "loss_spans")
    gathered = parts.groupBy("conv_id").agg(
        get(
            collect_list(when(col("whole"), _conversation_digests(array(part)))), 0
        ).alias("digests"),
        sort_array(collect_list(when(~col("whole"), part))).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    digested = gathered.withColumn(
        "digests", coalesce("digests", _conversation_digests(col("parts")))
    )
    return digested.select(
        "conv_id", "digests.turns.*", "digests.loss.*", "formatted_chars"
    )

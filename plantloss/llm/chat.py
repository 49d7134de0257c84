"""Render conversations with a compiled chat template to produce training text and loss spans.

A conversation is a group of rows with ``conv_id``, ``turn``, ``role`` and ``text``. Typical conversations need one
shuffle and produce one row. Very long ones are indexed across the cluster and split into consecutive *parts* that are
rendered in parallel, so no conversation has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantloss.distributed.skew import split_large_groups
from plantloss.llm.documents import text_or_empty
from plantloss.llm.execution import ColumnArrays, map_batches, slices
from plantloss.llm.ranking import with_positions
from plantloss.llm.template_compiler import Escape, RenderBuffer, Turn, compile_template

DEFAULT_TEMPLATE = """
{{- bos -}}
{%- for message in messages -%}
    {{- '<|role|>' ~ message.role ~ '<|text|>' -}}
    {%- if message.role != 'assistant' -%}
        {{- message.text ~ eos -}}
    {%- elif learn_to_stop -%}
        {%- generation -%} {{- message.text ~ eos -}} {%- endgeneration -%}
    {%- else -%}
        {%- generation -%} {{- message.text -}} {%- endgeneration -%} {{- eos -}}
    {%- endif -%}
{%- endfor -%}
{{- '<|role|>assistant<|text|>' if add_generation_prompt -}}
"""

# Special tokens and turn markers commonly used by chat models, plus the two added by the default template.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<|role|>",
    "<|text|>",
)

_DEFAULT_OPTIONS = {
    "bos": "<s>",
    "eos": "</s>",
    "learn_to_stop": False,
    "add_generation_prompt": False,
}
_CONTROL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>|</?\w+>|\[/?[A-Z_]+\]")
_CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]+);")
_PART_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, is_whole boolean, text string,"
    " loss_spans array<struct<start long, end long>>"
)
_PARSED_SCHEMA = "turns array<struct<role string, text string>>, loss_text string"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its ``options``, the control strings to escape, and a regex for parsing turns.

    Options extend or override ``bos``, ``eos``, ``learn_to_stop`` and ``add_generation_prompt``. To prevent token
    injection, messages are escaped for the ``control_strings``, ``bos``, ``eos`` and any token in the template or
    options of the form ``<|this|>``, ``<this>`` or ``[THIS]``. If ``turn_pattern`` is not set, turns are parsed in
    the default template's format.
    """

    template: str = DEFAULT_TEMPLATE
    options: Mapping[str, str | int | bool] = field(default_factory=dict)
    control_strings: tuple[str, ...] = CONTROL_STRINGS
    turn_pattern: str | None = None

    def __post_init__(self) -> None:
        if conflicts := [
            control
            for control in self.protected_strings()
            if re.search(r"[&;]|\A#?[0-9]*\Z", control)
        ]:
            raise ValueError(f"an escape could spell the control strings {conflicts}")

    def all_options(self) -> dict[str, str | int | bool]:
        return _DEFAULT_OPTIONS | dict(self.options)

    def protected_strings(self) -> list[str]:
        """Return all strings that are escaped inside messages."""
        options = self.all_options()
        boundary_tokens = filter(None, (str(options["bos"]), str(options["eos"])))
        template_tokens = _CONTROL_TOKEN_PATTERN.findall(
            " ".join([self.template, *map(str, options.values())])
        )
        return list(
            dict.fromkeys([*self.control_strings, *boundary_tokens, *template_tokens])
        )

    @cached_property
    def turn_finder(self) -> re.Pattern[str]:
        terminator = re.escape(str(self.all_options()["eos"])) or r"(?=<\|role\|>|\Z)"
        return re.compile(
            self.turn_pattern
            or rf"<\|role\|>(?P<role>.*?)<\|text\|>(?P<text>.*?){terminator}",
            re.DOTALL,
        )

    def escaper(self) -> Escape:
        """Return a function that replaces the first character of each control string with a reference like ``&#60;``.

        It also escapes ``&#``, to keep escaping reversible, and any prefix of either at the end of the text, which
        subsequent output could complete. If the text would continue such a prefix at the end of ``context``, its own
        first character is escaped. If ``is_truncated`` is set, anything may precede that context. Other text is unchanged.
        """
        controls = (*self.protected_strings(), "&#")
        alternatives = dict.fromkeys(
            re.escape(control[0])
            + f"(?={re.escape(control[1:end])}"
            + (")" if end == len(control) else r"\Z)")
            for control in controls
            for end in range(1, len(control) + 1)
        )
        escape_pattern = re.compile("|".join(alternatives))
        splits = [
            (control[:i], control[i:])
            for control in controls
            for i in range(1, len(control))
        ]
        prefixes = tuple({prefix for prefix, _ in splits})

        def escape(text: str, context: str = "", is_truncated: bool = False) -> str:
            if text and (is_truncated or context.endswith(prefixes)):
                suffixes = (
                    suffix
                    for prefix, suffix in splits
                    if context.endswith(prefix)
                    or is_truncated
                    and prefix.endswith(context)
                )
                if any(suffix.startswith(text[: len(suffix)]) for suffix in suffixes):
                    return f"&#{ord(text[0])};{escape(text[1:])}"
            return escape_pattern.sub(lambda match: f"&#{ord(match[0])};", text)

        return escape


@dataclass(frozen=True)
class PartLimits:
    """Size limits for parts. A part ends at each multiple of ``max_turns``, or after the turn that reaches ``max_chars``.

    Conversations with more than ``task_turns`` turns are distributed across tasks, which does not affect the output.
    """

    max_turns: int = 1000
    max_chars: int = 4 << 20
    task_turns: int = 20_000


def unescape(text: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def format_conversations(
    conversations: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    parts: PartLimits = PartLimits(),
) -> DataFrame:
    """Return one row per part: ``conv_id``, 0-based ``first_turn``, ``n_turns``, ``is_whole``, ``text`` and ``loss_spans``.

    Spans are code point offsets into the part's text. Null roles and texts are treated as empty, and text is never
    truncated. Turns are sorted by ``turn``, nulls first, with ties broken by role, text prefix and then a hash.
    Duplicate rows become duplicate turns, rows with a null id form one conversation, and other columns are ignored.
    """
    render = compile_template(
        chat_format.template, chat_format.all_options(), chat_format.escaper()
    )
    output_columns = StructType.fromDDL(_PART_SCHEMA).names

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        n_buffered = 0
        for batch in slices(batches, "text"):
            rows = []
            for conv_id, *fields in zip(*batch.to_pydict().values()):
                turn = Turn(*fields)
                if not n_buffered:
                    buffer = RenderBuffer(continues=turn.position > 0)
                render(turn, buffer)
                n_buffered = n_buffered + 1
                end = turn.position + 1
                n_total = turn.conversation_turns
                if (
                    end == n_total
                    or end % parts.max_turns == 0
                    or buffer.size >= parts.max_chars
                ):
                    rows.append(
                        (
                            conv_id,
                            end - n_buffered,
                            n_buffered,
                            n_buffered == n_total,
                            "".join(buffer.pieces),
                            buffer.spans,
                        )
                    )
                    n_buffered = 0
            if rows:
                yield dict(zip(output_columns, zip(*rows)))

    def render_turns(df: DataFrame) -> DataFrame:
        ordered_turns = df.select(
            "conversation.conv_id", "role", "text", "position", "group_size"
        )
        return map_batches(ordered_turns, render_batches, _PART_SCHEMA)

    turns = conversations.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    # Keep the sort keys short, because Spark collects a sample of them to range-partition long conversations.
    sort_keys = [
        "turn",
        F.expr("left(role, 64)"),
        F.expr("left(text, 64)"),
        F.xxhash64("role", "text"),
    ]
    small_df, large_df = split_large_groups(turns, ["conversation"], parts.task_turns)
    window = Window.partitionBy("conversation").orderBy(*sort_keys)
    group_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    formatted = render_turns(
        small_df.withColumns(
            {"position": F.row_number().over(window) - 1, "group_size": group_size}
        )
    )
    if large_df is None:
        return formatted
    indexed = with_positions(
        large_df.withColumn("row", F.monotonically_increasing_id()),
        "conversation",
        [*sort_keys, "row"],
    )
    repartitioned = indexed.repartition(
        "conversation", F.expr(f"position DIV {parts.max_turns}")
    )
    return formatted.union(
        render_turns(repartitioned.sortWithinPartitions("conversation", "position"))
    )


def parse_conversations(
    formatted: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Add each part's parsed ``turns`` and the ``loss_text`` covered by its loss spans, both unescaped."""
    input_df = formatted.drop("turns", "loss_text")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slices(batches, "text"):
            parts = batch.select(["text", "loss_spans"]).to_pylist()
            turns, loss_texts = zip(*(_parse_part(part, chat_format) for part in parts))
            yield dict(
                zip(batch.column_names, batch.columns),
                turns=turns,
                loss_text=loss_texts,
            )

    return map_batches(
        input_df,
        parse_batches,
        StructType([*input_df.schema, *StructType.fromDDL(_PARSED_SCHEMA)]),
    )


def compute_conversation_digests(
    formatted: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Parse materialized output and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each role and text followed by a newline, and ``loss_sha256`` hashes the loss text.
    Hashing is sequential, so a conversation's parts stream through one task. Single-part conversations are not shuffled.
    """
    output_columns = StructType.fromDDL(_DIGEST_SCHEMA).names

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in parts:
            turns, loss_text = _parse_part(part, chat_format)
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            n_chars = n_chars + len(part["text"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        parts = (
            part for batch in slices(batches, "text") for part in batch.to_pylist()
        )
        for rows in batched(
            (
                compute_digest(*conversation)
                for conversation in groupby(parts, itemgetter("conv_id"))
            ),
            10_000,
        ):
            yield dict(zip(output_columns, zip(*rows)))

    multipart_df = (
        formatted.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    dfs = (
        df.select("conv_id", "text", "loss_spans")
        for df in (formatted.filter("is_whole"), multipart_df)
    )
    return DataFrame.union(
        *(map_batches(df, digest_batches, _DIGEST_SCHEMA) for df in dfs)
    )


def _parse_part(
    part: dict, chat_format: ChatFormat
) -> tuple[list[tuple[str, str]], str]:
    matches = chat_format.turn_finder.finditer(part["text"])
    loss_text = "".join(
        unescape(part["text"][span["start"] : span["end"]])
        for span in part["loss_spans"]
    )
    return [
        (unescape(match["role"]), unescape(match["text"])) for match in matches
    ], loss_text

"""Option catalogs for the bridge tables, and set operations on selected options.

There are about thirty links per respondent, so jobs avoid shuffling individual links: ``pack`` aggregates a
respondent's links into one set-valued column, ``choices``, on the map side, and ``members`` or ``unpack``
explode the sets back into rows after the shuffle.

Within a set, an option is represented by its ``slot``. Reports group by slot, which is cheaper than grouping by
bridge name and option id, then call ``describe`` to join the option details onto the small result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import bitsets
from tallystar.functions.cells import items
from tallystar.functions.planning import constant_array
from tallystar.operators.frames import TooManyRowsError, collect_bounded, literal_frame
from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.ordering import with_row_number
from tallystar.questionnaire import (
    LINK_COLUMNS,
    LIST_QUESTIONS,
    ROW_KEY,
    VERSION_ORDER,
    ListQuestion,
)
from tallystar.runtime import materialize
from tallystar.star.items import explode_items

# Limits on option count and name size for using bit sets. Catalogs that exceed either fall back to arrays.
MAX_SLOTS = 4096
MAX_NAME_BYTES = 4096

OPTION_KEY = ["bridge", "option_id"]
OPTION_KEY_TYPE = "struct<bridge: string, option_id: bigint>"


class Option(NamedTuple):
    """A dimension option, scoped to one of the bridges that reference the dimension."""

    bridge: str
    option_id: int
    option_name: str


def open_catalog(
    options: DataFrame, questions: Sequence[ListQuestion] = LIST_QUESTIONS
) -> Catalog:
    """Build a catalog from the unioned dimensions in ``options``, using bit sets if small enough, else arrays."""
    bridge_options = options_by_bridge(options, questions)
    try:
        return BitSetCatalog.of(bridge_options, questions)
    except TooManyRowsError:
        return Catalog(
            broadcast_if_small(
                bridge_options.withColumn("slot", F.struct(*OPTION_KEY))
            ),
            questions,
        )


def open_id_catalog(options: DataFrame) -> Catalog:
    """Build a catalog for link-only operations, where an option id gets one slot even if it has several names."""
    return open_catalog(
        options.dropna(subset="option_id").withColumn("option_name", F.lit(""))
    )


def open_numbered_catalog(
    options: DataFrame, questions: Sequence[ListQuestion] = LIST_QUESTIONS
) -> NumberedCatalog:
    """Build a catalog with integer slots regardless of size, as required to index option vectors."""
    return number_options(options_by_bridge(options, questions), questions)


def number_options(
    bridge_options: DataFrame, questions: Sequence[ListQuestion]
) -> NumberedCatalog:
    """Build a numbered catalog from ``(bridge, option_id, option_name)`` rows."""
    try:
        return BitSetCatalog.of(bridge_options, questions)
    except TooManyRowsError:
        numbered = with_row_number(bridge_options, [], OPTION_KEY, "slot").withColumn(
            "slot", F.expr("int(slot - 1)")
        )
        table = materialize(numbered)
        return NumberedCatalog(broadcast_if_small(table), questions, table.count())


def options_by_bridge(
    options: DataFrame,
    questions: Sequence[ListQuestion] = LIST_QUESTIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a ``(bridge, option_id, option_name, keep...)`` row per option and bridge that uses its dimension."""
    stack_args = ", ".join(
        f"'{question.bridge}', '{question.dimension}'" for question in questions
    )
    return (
        options.selectExpr(
            "*", f"stack({len(questions)}, {stack_args}) AS (bridge, bridge_dimension)"
        )
        .filter("dimension = bridge_dimension")
        .selectExpr("bridge", "bigint(option_id) AS option_id", "option_name", *keep)
    )


def _key_array(options: Iterable[tuple[str, int]]) -> Column:
    return constant_array(
        (dict(zip(OPTION_KEY, option, strict=True)) for option in options),
        OPTION_KEY_TYPE,
    )


class Catalog:
    """An option catalog of any size. Slots are option keys, and sets are arrays bounded by the catalog size."""

    is_small = False

    def __init__(self, table: DataFrame, questions: Sequence[ListQuestion]):
        self.table = table
        self.questions = tuple(questions)

    def links(self, responses: DataFrame, *keep: str) -> DataFrame:
        """Extract the distinct links from the list cells of ``responses``, followed by the ``keep`` columns."""
        return self.unpack(self.pack_answers(responses, *keep)).select(
            *LINK_COLUMNS, *keep
        )

    def matched_items(self, responses: DataFrame, *keep: str) -> DataFrame:
        """Return the ``keep`` and option columns for each list item that exactly matches an option name."""
        exploded = explode_items(
            responses, *keep, questions=self.questions
        ).withColumnRenamed("item", "option_name")
        return exploded.join(self.table, ["bridge", "option_name"])

    def dangling(self, links: DataFrame) -> DataFrame:
        """Return the links whose bridge or option is missing from the catalog."""
        return links.join(self.table, OPTION_KEY, "anti")

    def distinct(self, links: DataFrame) -> DataFrame:
        """Deduplicate links, retaining those with no match in the catalog."""
        return links.select(*LINK_COLUMNS).distinct()

    def pack_answers(self, responses: DataFrame, *keep: str) -> DataFrame:
        """Aggregate matched list items into ``choices`` by ``response_id`` and ``keep``, omitting empty groups."""
        group_keys = ("response_id", *keep)
        return (
            self.matched_items(responses, *group_keys)
            .groupBy(*group_keys)
            .agg(self._gather().alias("choices"))
        )

    def with_row_choices(
        self,
        responses: DataFrame,
        name: str = "choices",
        questions: Sequence[ListQuestion] | None = None,
    ) -> DataFrame:
        """Add the set of options selected in each source row, limited to the columns of ``questions`` if given."""
        with_choices = Catalog(self.table, questions or self.questions).attach_choices(
            responses, responses, name
        )
        return with_choices.withColumn(name, self.or_empty(name))

    def attach_choices(
        self, df: DataFrame, answers: DataFrame, name: str = "choices"
    ) -> DataFrame:
        """Left join each source row in ``df`` to its set of choices in ``answers``, or null if it has none.

        List cells are packed on the map side, so the rows of ``df`` can be selected without shuffling the cell text.
        """
        packed = self.pack_answers(answers, *VERSION_ORDER).withColumnRenamed(
            "choices", name
        )
        return df.join(packed, list(ROW_KEY), "left")

    def pack(self, links: DataFrame) -> DataFrame:
        """Aggregate links into non-empty ``choices`` per ``response_id``, ignoring duplicate and dangling links."""
        return (
            links.join(self.table, OPTION_KEY)
            .groupBy("response_id")
            .agg(self._gather().alias("choices"))
        )

    def members(self, packed: DataFrame) -> DataFrame:
        """Explode ``choices`` into one row per member, with its ``slot``."""
        return packed.withColumn("slot", F.explode("choices")).drop("choices")

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode ``choices`` into one row per member, with its ``bridge`` and ``option_id``."""
        return (
            self.members(packed)
            .withColumns({field: self._field_of_slot(field) for field in OPTION_KEY})
            .drop("slot")
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Replace ``slot`` with ``bridge``, ``option_id`` and ``option_name`` from the catalog."""
        return df.join(self.table, "slot").drop("slot")

    def option_keys(self) -> Column:
        """Return ``choices`` as an array of ``(bridge, option_id)``, which stays valid when the catalog changes."""
        return F.col("choices")

    def or_empty(self, choices: str) -> Column:
        """Coalesce a null set, such as one from an outer join, to the empty set."""
        return F.coalesce(choices, F.array())

    def difference(self, left: str, right: str) -> Column:
        """Return the members of ``left`` that are not in ``right``."""
        return F.array_except(left, right)

    def count(self, bridge: str | None = None, choices: str = "choices") -> Column:
        """Count the members of a set, optionally filtered to one bridge."""
        return F.size(
            F.filter(choices, lambda choice: choice.bridge == bridge)
            if bridge
            else choices
        )

    def count_among(self, options: Iterable[tuple[str, int]]) -> Column:
        """Count how many of the given ``(bridge, option_id)`` keys are in ``choices``."""
        return F.size(F.array_intersect("choices", _key_array(options)))

    def _gather(self) -> Column:
        return F.collect_set("slot")

    def _field_of_slot(self, field: str) -> Column:
        return F.col("slot")[field]


class NumberedCatalog(Catalog):
    """A catalog of any size with integer slots from 0 to ``width - 1``, ordered by bridge and option id."""

    def __init__(self, table: DataFrame, questions: Sequence[ListQuestion], width: int):
        super().__init__(table, questions)
        self.width = width

    def slot_array(self) -> Column:
        """Return ``choices`` as an ``array<int>`` in ascending order."""
        return F.sort_array("choices")

    def digits(self) -> Column:
        """Encode ``choices`` as a bit string with one character per slot: ``1`` for a member and ``0`` otherwise."""
        ends = F.array_append(self.slot_array(), self.width)
        starts = F.array_prepend(self.slot_array(), -1)
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: F.repeat(F.lit("0"), end - start - 1)
            ),
            "1",
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        return self.describe(self.members(packed)).drop("option_name")


class BitSetCatalog(NumberedCatalog):
    """A numbered catalog small enough to inline in the query plan as literals. Sets are stored as bit sets."""

    is_small = True

    def __init__(
        self,
        spark: SparkSession,
        options: Iterable[Option],
        questions: Sequence[ListQuestion],
    ):
        self.options = sorted(set(options))
        rows = ((*option, slot) for slot, option in enumerate(self.options))
        table = literal_frame(
            spark, rows, "bridge string, option_id bigint, option_name string, slot int"
        )
        super().__init__(F.broadcast(table), questions, len(self.options))

    @classmethod
    def of(
        cls, bridge_options: DataFrame, questions: Sequence[ListQuestion]
    ) -> BitSetCatalog:
        """Collect ``(bridge, option_id, option_name)`` rows into a catalog.

        Raises ``TooManyRowsError`` if there are too many options or a name is too long.
        """
        name_too_long = f"octet_length(option_name) > {MAX_NAME_BYTES}"
        rows = collect_bounded(
            bridge_options.selectExpr(f"if({name_too_long}, NULL, struct(*))"),
            MAX_SLOTS,
            "options",
        )
        if any(option is None for (option,) in rows):
            raise TooManyRowsError(
                f"an option's name has more than {MAX_NAME_BYTES} bytes"
            )
        return cls(
            bridge_options.sparkSession,
            (Option(*option) for (option,) in rows),
            questions,
        )

    def slot_array(self) -> Column:
        return bitsets.to_array("choices", self.width)

    def digits(self) -> Column:
        return bitsets.to_bit_string("choices", self.width)

    def unpack(self, packed: DataFrame) -> DataFrame:
        return Catalog.unpack(self, packed)

    def slots(self, bridge: str | None = None) -> list[int]:
        """Return the catalog's slots, optionally filtered to one bridge."""
        return [
            slot
            for slot, option in enumerate(self.options)
            if bridge in (None, option.bridge)
        ]

    def with_row_choices(
        self,
        responses: DataFrame,
        name: str = "choices",
        questions: Sequence[ListQuestion] | None = None,
    ) -> DataFrame:
        """Add each row's set of choices without a join or aggregation, so it also works on streaming DataFrames."""
        return (
            responses.withColumn(
                "_slots", F.concat(*map(self._named_slots, questions or self.questions))
            )
            .withColumn(name, bitsets.from_array("_slots", self.width))
            .drop("_slots")
        )

    def distinct(self, links: DataFrame) -> DataFrame:
        """Deduplicate links using bit sets, so a task holds one set per response instead of one entry per link.

        Only dangling links keep their option key in the grouping key. Their sets contain a single sentinel slot,
        one past the last catalog slot.
        """
        sentinel_slot, width = self.width, self.width + 1
        is_dangling = F.col("slot") == sentinel_slot
        dangling_key = {
            field: F.when(is_dangling, F.col(field)) for field in OPTION_KEY
        }
        joined = (
            links.select(*LINK_COLUMNS)
            .join(self.table, OPTION_KEY, "left")
            .fillna(sentinel_slot, "slot")
        )
        packed = (
            joined.withColumns(dangling_key)
            .groupBy(*LINK_COLUMNS)
            .agg(bitsets.collect_bitset("slot", width).alias("choices"))
        )
        resolved_key = {
            field: dangling_key[field].otherwise(self._field_of_slot(field))
            for field in OPTION_KEY
        }
        return (
            bitsets.explode_members(packed, "choices", width)
            .withColumns(resolved_key)
            .select(*LINK_COLUMNS)
        )

    def members(self, packed: DataFrame) -> DataFrame:
        return bitsets.explode_members(packed, "choices", self.width)

    def option_keys(self) -> Column:
        keys = _key_array(option[:2] for option in self.options)
        return F.transform(
            bitsets.to_array("choices", self.width), lambda slot: keys[slot]
        )

    def or_empty(self, choices: str) -> Column:
        return F.coalesce(choices, bitsets.empty(self.width))

    def difference(self, left: str, right: str) -> Column:
        return bitsets.difference(left, right, self.width)

    def count(self, bridge: str | None = None, choices: str = "choices") -> Column:
        return bitsets.count_among(choices, self.slots(bridge))

    def count_among(self, options: Iterable[tuple[str, int]]) -> Column:
        keys = set(options)
        slots = (
            slot
            for slot, option in enumerate(self.options)
            if (option.bridge, option.option_id) in keys
        )
        return bitsets.count_among("choices", slots)

    def _gather(self) -> Column:
        return bitsets.collect_bitset("slot", self.width)

    def _field_of_slot(self, field: str) -> Column:
        element_type = self.table.schema[field].dataType.simpleString()
        return constant_array(
            (getattr(option, field) for option in self.options), element_type
        )[F.col("slot")]

    def _named_slots(self, question: ListQuestion) -> Column:
        slots = self.slots(question.bridge)
        option_names = constant_array(
            (self.options[slot].option_name for slot in slots), "string"
        )
        slot_lookup = constant_array([None, *slots], "int")
        return F.transform(
            items(question.column),
            lambda item: slot_lookup[F.array_position(option_names, item)],
        )

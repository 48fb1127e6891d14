"""Turn chat records of different layouts into one training format.

A record is JSON: a prompt with its response, an instruction with its output,
or a list of messages, each under the names its source uses. The hash of the
nested field paths that a record has selects the declared layout that says
where its turns are. They are then written with marks between them, and control
strings inside texts are escaped, so that no text can open or close a turn and
every text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.llm.expressions import let

TURN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"
#: What follows the first character of control strings that common chat templates use.
_CONTROL = r"\||/?s>|/?INST\]|</?SYS>>|(?:start|end)_of_turn>|(?:bos|eos|pad|unk)>"
_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns.

    ``messages`` names a list with the fields ``role`` and ``text`` in each
    element. Otherwise ``turns`` lists roles with the fields that make up their
    text, joined by an empty line. Fields in ``optional`` may be missing.
    ``roles`` renames roles.
    """

    name: str
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> list[str]:
        if self.messages:
            return [f"{self.messages}[0].{self.role}", f"{self.messages}[0].{self.text}"]
        return [f for _, fields in self.turns for f in fields]

    def path_sets(self) -> list[list[str]]:
        """Every set of paths that a record of this layout may have."""
        left_out = chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [[p for p in self.paths() if p not in out] for out in left_out]


LAYOUTS = (
    Layout("messages", messages="messages"),
    Layout("messages with text", messages="messages", text="text"),
    Layout("conversations", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(
        "instruction", optional=("system", "input"),
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def _fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.array_join(F.array(*paths), "\n"))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Struct of the ``layout``'s name and the ``turns`` (role, text) of a JSON record.

    Fields that no layout names don't matter. Null texts are empty, values that
    are no text are written as JSON. Both fields are null if the record fits no
    layout, is null, not JSON or longer than 128 MiB; a list without messages
    has no fields to tell its layout by.
    """
    known = sorted({p for layout in layouts for p in layout.paths()})

    def of(data: Column) -> Column:
        there = lambda path: F.try_variant_get(data, f"$.{path}", "variant").isNotNull()
        value = lambda name: F.coalesce(F.try_variant_get(data, f"$.{name}", "string"), F.lit(""))

        def turns(layout: Layout) -> Column:
            if layout.messages:
                kind = f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>"
                role = lambda m: F.coalesce(m[layout.role], F.lit(""))
                renamed = lambda r: F.coalesce(
                    *(F.when(r == old, F.lit(new)) for old, new in layout.roles.items()), r
                )
                return F.transform(F.try_variant_get(data, f"$.{layout.messages}", kind), lambda m: F.struct(
                    renamed(role(m)).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")
                ))
            found = []
            for role, fields in layout.turns:
                first, *rest = fields
                text = F.concat(value(first), *(F.when(value(f) != "", F.concat(F.lit("\n\n"), value(f))).otherwise("") for f in rest))
                turn = F.array(F.struct(F.lit(role).alias("role"), text.alias("text"))).cast(_TURNS)
                found.append(F.when(there(first), turn).otherwise(F.array().cast(_TURNS)))
            return F.concat(*found)

        def choose(paths: Column) -> Column:
            chosen = F.lit(None).cast(f"struct<layout: string, turns: {_TURNS}>")
            for layout in reversed(layouts):
                fits = [paths == _fingerprint([F.lit(p) for p in sorted(s)]) for s in layout.path_sets()]
                fit = fits[0]
                for other in fits[1:]:
                    fit |= other
                chosen = F.when(fit, F.struct(F.lit(layout.name).alias("layout"), turns(layout).cast(_TURNS).alias("turns"))).otherwise(chosen)
            return chosen

        return let(_fingerprint([F.when(there(p), F.lit(p)) for p in known]), choose)

    return let(F.try_parse_json(record), of)


def escaped(text: Column) -> Column:
    r"""``text`` with a backslash after every backslash and after the first character of every control string."""
    return F.regexp_replace(text, rf"\\|[<\[](?={_CONTROL})", r"$0\\")


def unescaped(text: Column) -> Column:
    r"""Undoes :func:`escaped`."""
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def formatted(turns: Column) -> Column:
    """Struct of the formatted ``text`` of a conversation and what to learn from it, ``loss``.

    Each turn is ``TURN``, the role (URL-encoded), a line end, the escaped text
    and ``END``. ``loss`` has the text of every assistant turn as the number of
    the turn (from 0) and the code points in it where the text begins and ends,
    so that a long conversation is read in one go. Null turns give null.
    """
    head = lambda t: F.concat(F.lit(TURN), F.url_encode(t["role"]), F.lit("\n"))
    parts = F.transform(turns, lambda t, i: F.struct(
        i.alias("turn"), (t["role"] == LEARNED).alias("learned"), F.length(head(t)).alias("start"),
        F.concat(head(t), escaped(t["text"])).alias("text"),
    ))
    return let(parts, lambda parts: F.when(parts.isNotNull(), F.struct(
        F.array_join(F.transform(parts, lambda p: F.concat(p["text"], F.lit(END))), "").alias("text"),
        F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: F.struct(
            p["turn"], p["start"], F.length(p["text"]).alias("end")
        )).alias("loss"),
    )))


def _written_turns(text: Column) -> Column:
    """The turns of a formatted conversation, each without its end mark."""
    return let(F.split(text, END.replace("|", r"\|")), lambda parts: F.slice(parts, F.lit(1), F.size(parts) - 1))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a conversation written by :func:`formatted`."""

    def turn(written: Column) -> Column:
        line = F.instr(written, "\n")
        return F.struct(
            F.url_decode(F.substr(written, F.lit(len(TURN) + 1), line - len(TURN) - 1)).alias("role"),
            unescaped(F.substr(written, line + 1)).alias("text"),
        )

    return F.transform(_written_turns(text), turn)


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a conversation written by :func:`formatted`, unescaped and in order."""
    return let(_written_turns(text), lambda written: F.transform(
        loss, lambda m: unescaped(F.substr(F.get(written, m["turn"]), m["start"] + 1, m["end"] - m["start"]))
    ))


def gather_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id, turns)``: rows of one turn each (``turn``, ``role``, ``text``) as one list per conversation, by turn.

    Turns without a number come first; those that share one are ordered by role
    and text, and repeated rows stay. Rows without an id make one conversation.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy(id_column).agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        id_column, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")
    )


def format_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """``records`` with the columns ``layout``, ``formatted`` and ``loss`` instead of ``record_column``.

    All rows stay. Columns of these names are replaced; all three are null for
    a record of unknown layout (see :func:`canonical_turns`).
    """
    out = let(canonical_turns(F.col(record_column)), lambda found: F.struct(
        found["layout"].alias("layout"), formatted(found["turns"]).alias("out")
    ))
    others = [c for c in records.columns if c not in (record_column, "layout", "formatted", "loss")]
    return records.select(*others, out.alias("_found")).select(
        *others, F.col("_found.layout").alias("layout"), F.col("_found.out.text").alias("formatted"), F.col("_found.out.loss").alias("loss")
    )

"""Chat template formatting and role transition validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when

from backpay.errors import SettingsError

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a conversation turn, and a state machine of valid role transitions.

    A turn is rendered as ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and
    ``separator``. Inside roles and texts, ``&`` and the markers are escaped as ``&0;``, ``&1;``
    and so on. This prevents message content from injecting a turn, and is always reversible.

    Attributes:
        opening_roles: roles allowed in the first turn.
        successors: mapping from each role to the roles allowed in the next turn.
        closing_roles: roles allowed in the last turn.
        trained_roles: roles whose text contributes to the training loss.
        train_on_turn_end: whether their ``turn_end`` also contributes, which teaches a model to stop.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    opening_roles: tuple[str, ...]
    successors: Mapping[str, tuple[str, ...]]
    closing_roles: tuple[str, ...]
    trained_roles: tuple[str, ...]
    train_on_turn_end: bool = False

    def __post_init__(self):
        for marker in (self.turn_start, self.turn_end, self.role_end):
            if not marker or _ESCAPE in marker or marker[0] in "0123;":
                raise SettingsError(
                    f"the marker {marker!r} could be mistaken for an escape"
                )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Return whether ``role`` may follow ``previous_role``, which is null for the first turn."""
        is_allowed = when(previous_role.isNull(), role.isin(*self.opening_roles))
        for from_role, next_roles in self.successors.items():
            is_allowed = is_allowed.when(
                previous_role == from_role, role.isin(*next_roles)
            )
        return is_allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> list[tuple[str, Column, Column]]:
        """Render a turn as a list of (kind, text, loss flag) segments."""
        header = concat(
            lit(self.turn_start), self.escape(role, in_header=True), lit(self.role_end)
        )
        is_trained = role.isin(*self.trained_roles)
        return [
            ("header", header, lit(False)),
            ("content", self.escape(text), is_trained),
            ("end", lit(self.turn_end), is_trained & lit(self.train_on_turn_end)),
            ("separator", lit(self.separator), lit(False)),
        ]

    def escape(self, text: Column, in_header: bool = False) -> Column:
        """Escape the reserved markers in a text, or in a role if ``in_header`` is set."""
        for literal, escaped in self._codes(in_header):
            text = replace(text, lit(literal), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore an escaped text or role."""
        for literal, escaped in reversed(self._codes(in_header=True)):
            text = replace(text, lit(escaped), lit(literal))
        return text

    def _codes(self, in_header: bool) -> list[tuple[str, str]]:
        reserved = [
            _ESCAPE,
            self.turn_start,
            self.turn_end,
            *([self.role_end] if in_header else []),
        ]
        return [
            (literal, f"{_ESCAPE}{index};") for index, literal in enumerate(reserved)
        ]


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    opening_roles=("system", "user"),
    successors={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closing_roles=("assistant",),
    trained_roles=("assistant",),
)

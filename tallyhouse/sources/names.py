"""Column names as they arrive and as the library spells them."""

from collections import Counter
from collections.abc import Mapping, Sequence


def quoted(name: str) -> str:
    """A column name as SQL must spell it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def to_snake_case(
    names: Sequence[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """Names trimmed, in lower case and with underscores for spaces; they must stay distinct.

    ``aliases`` maps such a name to the one to use instead.
    """
    plain = [name.strip().lower().replace(" ", "_") for name in names]
    renamed = [(aliases or {}).get(name, name) for name in plain]
    collisions = sorted(name for name, times in Counter(renamed).items() if times > 1)
    if collisions:
        raise ValueError(f"column names collide once normalised: {collisions}")
    return renamed


def require_columns(found: Sequence[str], declared: Sequence[str], source: str) -> None:
    """Raise ``ValueError`` unless the input ``source`` has every declared column."""
    missing = [name for name in declared if name not in found]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")

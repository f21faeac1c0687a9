"""CSV record boundary detection using the quoting rules of RFC 4180.

Spark's CSV reader tolerates malformed quoting, so one unmatched quote can make it read thousands of
valid records as a single value. Whether a line break ends a record depends on the preceding lines,
so this step scans a file's lines sequentially; Spark then parses the resulting records.
"""

import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def split_records(
    lines: Iterable[str], separator: str, fields: int, max_lookahead_chars: int
) -> Iterator[tuple[str, bool]]:
    """Yield each record's text and whether it is correctly quoted and has ``fields`` fields.

    ``lines`` must have their line feeds stripped. Records may end in LF or CRLF, and empty lines
    between records are skipped. A line with an unclosed quote starts a multiline record only if the
    following lines complete a valid one within ``max_lookahead_chars`` characters. Otherwise only
    that line is marked malformed, and scanning resumes at the next line.
    """
    sep_pattern = re.escape(separator)
    field_pattern = f'(?:"{_QUOTED_TEXT}"|[^"{sep_pattern}]*+)'
    is_valid_record = re.compile(
        f"{field_pattern}(?:{sep_pattern}{field_pattern}){{{fields - 1}}}"
    ).fullmatch
    has_unclosed_quote = re.compile(
        f'(?:{field_pattern}{sep_pattern})*+"{_QUOTED_TEXT}'
    ).fullmatch
    line_iter, pushback_buffer = iter(lines), []

    def read_next_line() -> str | None:
        return pushback_buffer.pop() if pushback_buffer else next(line_iter, None)

    for line in iter(read_next_line, None):
        text = line.removesuffix("\r")
        if not text:
            continue
        if is_valid_record(text):
            yield text, True
            continue
        lookahead_lines = []
        remaining_chars = max_lookahead_chars
        in_quotes = has_unclosed_quote(line)
        while (
            in_quotes
            and remaining_chars > 0
            and (next_line := read_next_line()) is not None
        ):
            lookahead_lines.append(next_line)
            remaining_chars = remaining_chars - len(next_line) - 1
            in_quotes = has_unclosed_quote(f'"{next_line}')
        multiline_text = "\n".join([line, *lookahead_lines]).removesuffix("\r")
        if is_valid_record(multiline_text):
            yield multiline_text, True
        else:
            yield text, False
            pushback_buffer += reversed(lookahead_lines)

"""Sequential reference CSV parser used to validate the distributed reader."""

import re

_CELL_PATTERN = r'"(?:[^"]|"")*+"|(?!")(?:[^,\r\n]|\r(?!\n))*'
_ROW_PATTERN = re.compile(rf"((?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*)\r?\n")


def read_rows(body: str, num_columns: int = 7) -> list[tuple]:
    """Parse ``body``, which must end in LF, into ``(*values, corrupt_record)`` tuples.

    ``corrupt_record`` is None for valid rows. For malformed rows it holds the first line and all values are None.
    """
    rows, offset = [], 0
    while offset < len(body):
        match = _ROW_PATTERN.match(body, offset)
        end = match.end() if match else body.index("\n", offset) + 1
        if not match:
            rows.append(
                (*[None] * num_columns, body[offset : end - 1].removesuffix("\r"))
            )
        elif match[1].strip(" "):
            cells = (
                re.findall(f"({_CELL_PATTERN}),", match[1] + ",") + [""] * num_columns
            )
            values = [
                cell[1:-1].replace('""', '"') if cell.startswith('"') else cell
                for cell in cells[:num_columns]
            ]
            rows.append((*(value or None for value in values), None))
        offset = end
    return rows

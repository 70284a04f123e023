"""Column expressions and small DataFrame helpers shared by the operators."""
from tessera.functions.numbering import bounded_broadcast, number_rows
from tessera.functions.text import (
    char_length,
    decode_sql_string,
    decode_tab_field,
    sql_token_pattern,
)

__all__ = [
    "bounded_broadcast",
    "char_length",
    "decode_sql_string",
    "decode_tab_field",
    "number_rows",
    "sql_token_pattern",
]

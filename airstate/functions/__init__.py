"""Column expressions: text casts, derived silver columns and geometry."""

from airstate.functions.casts import (
    parse_bool,
    parse_float32,
    parse_int32,
    type_states,
)
from airstate.functions.derived import (
    altitude_diff,
    decode,
    epoch_text,
    vertical_category,
)
from airstate.functions.geo import inside_ring

__all__ = [
    "altitude_diff",
    "decode",
    "epoch_text",
    "inside_ring",
    "parse_bool",
    "parse_float32",
    "parse_int32",
    "type_states",
    "vertical_category",
]

"""Column expressions: text cleaning, URL handling and time parsing."""

from newsloom.functions.arrays import elements_with_position, explode_elements
from newsloom.functions.text import (
    clean_text, collapse_spaces, text_collapse_whitespace, text_drop_controls,
    text_drop_hex_escapes, text_printable_ascii, text_strip_edges, text_trim)

__all__ = [
    "elements_with_position", "explode_elements",
    "clean_text", "collapse_spaces", "text_collapse_whitespace", "text_drop_controls",
    "text_drop_hex_escapes", "text_printable_ascii", "text_strip_edges", "text_trim",
    
    
]

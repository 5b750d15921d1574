"""The silver layer: validated, typed and labelled feed rows."""

"""Tables that cut lineage: written once to the shared folder, then read back."""

from tickwise.session import materialize as stored

__all__ = ["stored"]

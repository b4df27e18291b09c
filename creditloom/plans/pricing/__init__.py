"""Price increase monitoring: where increases occur, whether they take effect and what they cost."""

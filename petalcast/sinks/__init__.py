"""Writers: versioned state, whole-table replacement and partition replacement."""

"""Landing readers, Bronze loading, lineage, inventory, history and exports."""

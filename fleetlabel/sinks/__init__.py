"""Writers: catalog tables, layered warehouse tables, bucketed tables, CSV export, JDBC mirror."""

"""Reading exports and code lists; writing warehouse tables and reports."""

"""Writers: CSV and ZIP exports and the typed warehouse tables."""

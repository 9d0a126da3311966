"""Writers of Bronze, Silver, Gold and exports."""

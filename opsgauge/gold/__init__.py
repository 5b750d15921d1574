"""Gold layer: health tables aggregated from the silver layer."""

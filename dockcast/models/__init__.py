"""Models trained on forecast history: seasonality, projections, overflow risk and segmentation."""

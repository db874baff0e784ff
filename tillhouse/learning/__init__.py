"""MLlib models trained on purchases: customer segmentation, repeat purchase prediction and product classification."""

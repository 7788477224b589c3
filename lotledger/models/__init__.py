"""Planning models: length of stay, hourly arrivals and customer segmentation."""

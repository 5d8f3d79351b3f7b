"""Models trained on the stored data: product classifiers, activity forecasting and channel segmentation."""

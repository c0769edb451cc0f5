"""Models trained on the order history. Predictive models are evaluated on a later holdout period."""

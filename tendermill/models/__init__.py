"""The six models: two staging views, the transaction view and three marts."""

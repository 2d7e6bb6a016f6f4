"""Models trained on the stored events. Later events are used only for evaluation."""

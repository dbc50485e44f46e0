"""DataFrame-in, DataFrame-out building blocks. They know nothing of paths or sessions."""

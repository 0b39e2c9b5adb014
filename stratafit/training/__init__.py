"""Matrix factorization with stratified stochastic gradient descent and alternating least squares."""

{finite_harvests}

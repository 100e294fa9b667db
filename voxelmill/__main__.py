from voxelmill.cli import main

main()
